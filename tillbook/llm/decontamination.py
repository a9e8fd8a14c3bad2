"""Detect benchmark contamination in a corpus, including truncated and paraphrased items.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent
semantic space (see `latent`). The words around each candidate passage are then aligned with the
item using a longest common subsequence (LCS) weighted by word rarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import settle, unpack_row, wrap
from tillbook.llm.latent import (
    PASSAGE_WORDS,
    CHUNK_WORDS,
    LatentSpace,
    Strips,
    fit_latent_space,
)
from tillbook.llm.tasks import Batches, decode_utf8, map_blocks, encode_utf8
from tillbook.llm.words import ngram_hashes, offsets_to_run_ids
from tillbook.operators.joins import join_salted, union_all

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_SCORE_BATCH_SIZE = 1 << 18
# Shorter items cover so little of a passage that even an exact copy has low cosine similarity.
_SHORT_ITEM_WORDS = 20
_ALIGNED_WORDS = 5 * PASSAGE_WORDS


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a document span to a benchmark item.

    A candidate passage must reach `min_cosine`, which is lowered for short items, and contain
    `min_shared` of the item passage's weight. Overlap is the fraction of the item's word weight in
    the common subsequence; long items are scored in 160-word windows. A leak requires
    `min_overlap`, or `min_overlap_with_answer` plus the item's answer, or `excerpt_words`
    consecutive words of the item. It must also share `min_words` words, or match a shorter item
    verbatim. Items below `min_item_words` never match, as they could appear by chance. If an item
    has no answer, its last `closing_words` words are used instead.
    """

    min_cosine: float = 0.35
    min_shared: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    excerpt_words: int = 13
    min_words: int = 8
    min_item_words: int = 5
    closing_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer: str | None = None,
    rank: int = 128,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """Return the `doc_id`, `item_id`, `cosine`, `overlap` and `has_answer` of each leak.

    `benchmark` has `item_id`, `text` and optionally the column named by `answer`. It is broadcast
    in blocks of about `block_bytes`, with one corpus scan per block. Case and punctuation are
    ignored. Null and empty texts match nothing. Rows are searched independently, so null ids pass
    through and duplicate documents produce duplicate leaks. Other columns are ignored. Long texts
    are not truncated, and the result is empty if either input is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"),
        encode_utf8("text").alias("text"),
        encode_utf8(F.col(answer).cast("string") if answer else F.lit("")).alias(
            "answer"
        ),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 64)).first()[0] or 1
    )
    space = fit_latent_space(
        union_all([texts.select("text"), items.select("text")]), rank
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    return union_all(
        _search_index(
            texts, _BenchmarkIndex(items.filter(block_id == i).toArrow(), space, rules)
        )
        for i in range(num_blocks)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated` and the best match's `item_id` and `overlap` per `docs` row.

    Rows with the same id, including null, get the same result. Ties go to the lowest `item_id`.
    """
    match = F.struct((-F.col("overlap")).alias("order"), "item_id", "overlap")
    best_matches = leaks.groupBy("doc_id").agg(F.min(match).alias("best"))
    return _join_on_doc_id(docs.select("doc_id"), best_matches, "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        "best.item_id",
        F.coalesce("best.overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `leaks`, using a null-safe anti join."""
    packed = wrap(docs, doc_id=F.col("doc_id"))
    return unpack_row(
        _join_on_doc_id(packed, leaks.select("doc_id").distinct(), "left_anti")
    )


def common_subsequence(matches: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """Return the weight and length of the maximum-weight common subsequence of two word lists.

    `matches[i, j]` is true if word i of the first list, with weight `weights[i]`, equals word j of
    the second.
    """
    scale, length_bits = 1024, 24
    gains = np.rint(weights * scale).astype(np.int64) << length_bits | 1
    scores = np.zeros(matches.shape[1] + 1, np.int64)
    for row in np.flatnonzero(matches.any(axis=1)):
        extended = (scores[:-1] + gains[row]) * matches[row]
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], extended))
    weight, length = divmod(int(scores[-1]), 1 << length_bits)
    return weight / scale, length


class _BenchmarkIndex:
    """A search index over one block of benchmark items and their passage embeddings."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        self._space = space
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        chunks = Strips.of(decode_utf8(items["text"]))
        answers = Strips.of(decode_utf8(items["answer"]))
        self._words = np.split(chunks.hashes, chunks.words.bounds[1:-1])
        self._answers = np.split(answers.hashes, answers.words.bounds[1:-1])
        first, last = chunks.passages()
        item_idx = offsets_to_run_ids(chunks.bounds)[first]
        lengths = np.diff(chunks.words.bounds)[item_idx]
        eligible = lengths >= rules.min_item_words
        self._items = item_idx[eligible]
        self._starts = (first - chunks.bounds[item_idx])[eligible] * CHUNK_WORDS
        length_ratio = np.minimum(lengths[eligible] / _SHORT_ITEM_WORDS, 1)
        self._thresholds = (rules.min_cosine * np.sqrt(length_ratio)).astype(np.float32)
        self._terms = chunks.passage_terms(first[eligible], last[eligible])
        if eligible.any():
            self._vectors = space.embed(
                chunks.terms, first[eligible], last[eligible]
            ).T.copy()

    def search(self, blocks: Batches) -> Batches:
        """Yield the leaks in each document batch, keeping the best alignment per row and item."""
        for block in blocks:
            chunks = Strips.of(decode_utf8(block["text"]))
            bounds, best = chunks.words.bounds, {}
            for row, start, passage_idx, cosine in self._candidates(chunks):
                item_idx = self._items[passage_idx]
                if best.get((row, item_idx), (0,))[0] < 1:
                    words = chunks.hashes[bounds[row] : bounds[row + 1]]
                    if leak := self._verify(words, start, passage_idx):
                        best[row, item_idx] = max(
                            best.get((row, item_idx), ()), (*leak, cosine)
                        )
            doc_ids = block["doc_id"].to_pylist()
            leaks = [
                (
                    doc_ids[row],
                    self._ids[item_idx],
                    min(cosine, 1.0),
                    overlap,
                    has_answer,
                )
                for (row, item_idx), (overlap, has_answer, cosine) in best.items()
            ]
            if leaks:
                yield pa.record_batch(list(zip(*leaks)), schema=_LEAKS_SCHEMA)

    def _candidates(self, chunks: Strips) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, word offset, benchmark passage index, cosine) for each candidate match."""
        if not len(self._items):
            return
        first, last = chunks.passages()
        rows = offsets_to_run_ids(chunks.bounds)[first]
        starts = (first - chunks.bounds[rows]) * CHUNK_WORDS
        batch_size = max(64, _SCORE_BATCH_SIZE // len(self._items))
        for offset in range(0, len(first), batch_size):
            batch = slice(offset, offset + batch_size)
            cosines = (
                self._space.embed(chunks.terms, first[batch], last[batch])
                @ self._vectors
            )
            i, j = np.divmod(
                _sparse_flatnonzero(cosines >= self._thresholds), len(self._items)
            )
            terms = chunks.passage_terms(first[offset + i], last[offset + i])
            mask = (
                self._space.shared_weight(self._terms[j], terms)
                >= self._rules.min_shared
            )
            columns = rows[offset + i], starts[offset + i], j, cosines[i, j]
            yield from zip(*(column[mask].tolist() for column in columns))

    def _verify(
        self, text: np.ndarray, start: int, passage_idx: int
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if the candidate near word `start` is a leak, else None."""
        rules = self._rules
        item_idx = self._items[passage_idx]
        offset = self._starts[passage_idx]
        words = self._words[item_idx]
        answer = self._answers[item_idx]
        if not len(answer):
            answer = words[-rules.closing_words :]
        skipped = max(min(offset - 2 * PASSAGE_WORDS, len(words) - _ALIGNED_WORDS), 0)
        words = words[skipped : skipped + _ALIGNED_WORDS]
        start = start - offset + skipped
        margin = PASSAGE_WORDS + len(words) // 4
        region = text[
            max(start - margin, 0) : start + len(words) + len(answer) + margin
        ]
        if _contains_phrase(region, words):
            return 1.0, _contains_phrase(region, answer)
        matches = words[:, None] == region
        present = matches.any(axis=1)
        if np.count_nonzero(present) < min(rules.min_words, len(words)):
            return None
        weights = self._space.weights(words)
        is_excerpt = _has_common_ngram(
            words, region, min(rules.excerpt_words, len(words))
        )
        if (
            not is_excerpt
            and weights @ present < rules.min_overlap_with_answer * weights.sum()
        ):
            return None
        lcs_weight, lcs_length = common_subsequence(matches, weights)
        overlap = 1.0 if lcs_length == len(words) else lcs_weight / float(weights.sum())
        has_answer = _contains_phrase(region, answer)
        threshold = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        is_leak = is_excerpt or (lcs_length >= rules.min_words and overlap >= threshold)
        return (overlap, has_answer) if is_leak else None


def _join_on_doc_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    return join_salted(
        docs, lookup, ["doc_id"], F.spark_partition_id(), how, null_safe=True
    )


def _search_index(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    schema = (
        "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
    )
    leaks = settle(
        map_blocks(texts, lambda blocks: broadcast_index.value.search(blocks), schema)
    )
    broadcast_index.destroy()
    return leaks


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Return the flat indices of a sparse mask's true entries, scanning eight at a time."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return byte_idx[bit_idx >> 3] << 3 | bit_idx & 7


def _contains_phrase(text: np.ndarray, words: np.ndarray) -> bool:
    """Check whether `words` occurs as a contiguous sequence in `text`."""
    starts = np.flatnonzero(text[: max(len(text) - len(words) + 1, 0)] == words[0])
    return bool(
        (text[starts[:, None] + np.arange(len(words))] == words).all(axis=1).any()
    )


def _has_common_ngram(words: np.ndarray, other: np.ndarray, n: int) -> bool:
    return not set(ngram_hashes(words, n).tolist()).isdisjoint(
        ngram_hashes(other, n).tolist()
    )
