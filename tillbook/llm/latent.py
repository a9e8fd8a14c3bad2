"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Texts are split into chunks of 16 words. A passage is two adjacent chunks, so passages overlap
by half. Words are hashed to a fixed number of terms, and a term counts once per chunk. Given the
chunk-term matrix A, tasks accumulate A'A times a random matrix, and the right singular vectors
are derived from that sketch (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011). The sketch size depends on the number of terms and the rank, not on the corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.frames import settle
from tillbook.llm.tasks import (
    Batches,
    decode_utf8,
    map_blocks,
    sum_over_blocks,
    encode_utf8,
)
from tillbook.llm.words import Words, offsets, offsets_to_run_ids, run_starts, top_bits
from tillbook.sources.scratch import scratch_scope

CHUNK_WORDS = 16
PASSAGE_WORDS = 2 * CHUNK_WORDS

_TERM_BITS = 15
# The term used to pad a chunk. Its weight is always zero.
_PADDING_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 8
# Number of vectors to gather at once, so that they stay in the CPU cache until summed.
_CACHED_VECTORS = 384
# A chunk index and a term must fit together in one 32-bit sort key.
_SKETCH_BATCH_CHUNKS = 1 << 15
_CHUNKS_PER_ROW = 64


class Strips(NamedTuple):
    """Chunks stored as rows of `CHUNK_WORDS` terms. Text i spans rows `bounds[i]:bounds[i + 1]`."""

    words: Words
    hashes: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Strips":
        """Split full texts into chunks."""
        words = Words.of(texts)
        hashes = words.hashes()
        terms, bounds = _to_padded_rows(
            top_bits(hashes, _TERM_BITS), words.bounds, _PADDING_TERM
        )
        terms.sort()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING_TERM
        return cls(words, hashes, terms, bounds)

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's first and last chunk index. They match for a single-chunk text."""
        text_ids = offsets_to_run_ids(self.bounds)
        first = np.arange(len(text_ids))
        last = np.minimum(first + 1, self.bounds[text_ids + 1] - 1)
        is_passage_start = (last > first) | run_starts(text_ids)
        return first[is_passage_start], last[is_passage_start]

    def passage_terms(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the terms of the given passages as rows of width `PASSAGE_WORDS`."""
        terms = self.terms.take(np.column_stack([first, last]), axis=0).astype(
            np.uint16
        )
        terms[last == first, 1] = _PADDING_TERM
        return terms.reshape(-1, PASSAGE_WORDS)


@dataclass(frozen=True)
class LatentSpace:
    """Each term's inverse document frequency (IDF) and its IDF-weighted latent vector."""

    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF for each word hash."""
        return self.idf[top_bits(hashes, _TERM_BITS)]

    def shared_weight(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        """Return, per row, the IDF-weighted fraction of `terms` also found in `other_terms`."""
        term_columns = np.ascontiguousarray(terms.T)
        is_shared = np.zeros(term_columns.shape, bool)
        for column in np.ascontiguousarray(other_terms.T):
            is_shared |= term_columns == column
        weights = self.idf.take(term_columns)
        return (weights * is_shared).sum(axis=0) / weights.sum(axis=0)

    def embed(
        self, terms: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Embed passages as unit vectors. The passages must be in ascending order."""
        chunk_vectors = _sum_rows(self.vectors, terms[first[0] : last[-1] + 1])
        passage_vectors = chunk_vectors.take(first - first[0], axis=0)
        passage_vectors += chunk_vectors.take(last - first[0], axis=0)
        return _normalize_rows(passage_vectors)


def fit_latent_space(
    texts_df: DataFrame, rank: int = 128, power_iterations: int = 0
) -> LatentSpace:
    """Fit on the `text` column, with one pass for frequencies and one per multiplication by A'A.

    Texts are chunked once. Each pass reads the chunks from scratch space, at two bytes per word.
    Each term's row of the singular vectors is scaled to the term's IDF. Rare words would otherwise
    have negligible weight, even though they are the best indicators of a passage's source.
    """
    packed_df = map_blocks(
        texts_df.select(encode_utf8("text").alias("text")), _pack_chunks, "text binary"
    )
    with scratch_scope():
        chunks_df = settle(packed_df)
        frequencies = sum_over_blocks(
            chunks_df, _count_terms, [_PADDING_TERM + 1], np.int64
        )
        num_chunks = frequencies.sum() // CHUNK_WORDS
        idf = (1 + np.log((num_chunks + 1) / (frequencies + 1))).astype(np.float32)
        idf[_PADDING_TERM] = 0
        shape = len(idf), rank + _OVERSAMPLING
        sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
        for _ in range(power_iterations + 1):
            basis = sketch @ _inverse_sqrt_factors(sketch, sketch)[1]
            sketch = (
                _multiply_by_cooccurrence(chunks_df, basis * idf[:, None])
                * idf[:, None]
            )
    # A'A is approximately F F' for this factor F, so its left singular vectors approximate the
    # right singular vectors of A.
    factor = sketch @ _inverse_sqrt_factors(basis, sketch)[1]
    eigenvalues, whitening = _inverse_sqrt_factors(factor, factor)
    unit_vectors = _normalize_rows(factor @ whitening[:, :rank])
    return LatentSpace(idf, unit_vectors * idf[:, None], np.sqrt(eigenvalues[:rank]))


def _multiply_by_cooccurrence(chunks_df: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute B'B times `matrix`, where B is the binary chunk-term matrix."""
    broadcast_matrix = chunks_df.sparkSession.sparkContext.broadcast(matrix)

    def accumulate(acc: np.ndarray, blocks: Batches) -> None:
        for terms in _iter_chunk_batches(blocks):
            _add_transposed(acc, terms, _sum_rows(broadcast_matrix.value, terms))

    product = sum_over_blocks(chunks_df, accumulate, matrix.shape, np.float32)
    broadcast_matrix.destroy()
    return product


def _inverse_sqrt_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues of left'right, and eigenvectors divided by sqrt(eigenvalue)."""
    eigvals, eigvecs = np.linalg.eigh(
        left.T.astype(np.float64) @ right.astype(np.float64)
    )
    eigvals = eigvals[::-1].clip(0)
    eigvecs = eigvecs[:, ::-1]
    above_cutoff = eigvals > 1e-6 * eigvals[0]
    return eigvals, (
        eigvecs * above_cutoff / np.sqrt(np.where(above_cutoff, eigvals, 1))
    ).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix) + 1e-30)[:, None]


def _to_padded_rows(
    values: np.ndarray, bounds: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each sequence into padded rows of `CHUNK_WORDS`; return the rows and row offsets."""
    lengths = np.diff(bounds)
    row_bounds = offsets(-(-lengths // CHUNK_WORDS))
    rows = np.full((row_bounds[-1], CHUNK_WORDS), pad_value, np.int32)
    shifts = np.repeat((row_bounds * CHUNK_WORDS - bounds)[:-1], lengths)
    rows.ravel()[shifts + np.arange(len(values))] = values
    return rows, row_bounds


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`."""
    num_rows, width = indices.shape
    if width > _CACHED_VECTORS:
        parts = np.array_split(indices, -(-width // _CACHED_VECTORS), axis=1)
        return sum(_sum_rows(matrix, part) for part in parts)
    batch_size = min(_CACHED_VECTORS // width, num_rows)
    tail_start = num_rows - num_rows % batch_size
    sums = np.empty((num_rows, matrix.shape[1]), np.float32)
    buffer = np.empty((width, batch_size, matrix.shape[1]), np.float32)
    ones = np.ones(width, np.float32)
    summands = buffer.reshape(width, -1)
    batches = np.ascontiguousarray(
        indices[:tail_start].reshape(-1, batch_size, width).swapaxes(1, 2), np.intp
    )
    for batch, out in zip(batches, sums[:tail_start].reshape(len(batches), -1)):
        # All indices are in range. In its default mode, `take` would copy `buffer` twice more.
        matrix.take(batch, axis=0, out=buffer, mode="clip")
        np.dot(ones, summands, out=out)
    if tail_start < num_rows:
        sums[tail_start:] = matrix.take(indices[tail_start:].T, axis=0).sum(axis=0)
    return sums


def _add_transposed(acc: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each chunk's vector to the rows of `acc` indexed by its terms.

    Terms with the same chunk count are summed in one batch, so each occurrence costs one vector
    lookup.
    """
    chunk_ids = np.arange(len(terms), dtype=np.uint32)
    sort_keys = np.sort(terms.astype(np.uint32) << 16 | chunk_ids[:, None], axis=None)
    bounds = np.searchsorted(
        sort_keys, np.arange(_PADDING_TERM + 1, dtype=np.uint32) << 16
    )
    chunks_by_term = sort_keys & 0xFFFF
    counts = np.diff(bounds)
    terms_by_count = np.argsort(counts, kind="stable")
    for group in np.split(
        terms_by_count, np.flatnonzero(run_starts(counts[terms_by_count]))[1:]
    ):
        if count := counts[group[0]]:
            sums = _sum_rows(
                vectors, chunks_by_term.take(bounds[group, None] + np.arange(count))
            )
            sums += acc.take(group, axis=0)
            acc[group] = sums


def _pack_chunks(blocks: Batches) -> Batches:
    """Serialise chunk terms as 16-bit integers, up to `_CHUNKS_PER_ROW` chunks per binary row."""
    for batch in blocks:
        terms = Strips.of(decode_utf8(batch["text"])).terms.astype("<u2")
        starts = range(0, len(terms), _CHUNKS_PER_ROW)
        if rows := [
            terms[start : start + _CHUNKS_PER_ROW].tobytes() for start in starts
        ]:
            yield pa.record_batch({"text": pa.array(rows, pa.binary())})


def _unpack_chunks(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch["text"].to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(rows), "<u2").reshape(-1, CHUNK_WORDS)


def _count_terms(counts: np.ndarray, blocks: Batches) -> None:
    for batch in blocks:
        counts += np.bincount(_unpack_chunks(batch).ravel(), minlength=len(counts))


def _iter_chunk_batches(blocks: Batches) -> Iterator[np.ndarray]:
    """Yield all chunks in batches of up to `_SKETCH_BATCH_CHUNKS`."""
    buffer, num_buffered = [], 0
    for batch in blocks:
        buffer.append(_unpack_chunks(batch))
        num_buffered += len(buffer[-1])
        if num_buffered >= _SKETCH_BATCH_CHUNKS:
            split_points = range(
                _SKETCH_BATCH_CHUNKS, num_buffered + 1, _SKETCH_BATCH_CHUNKS
            )
            *full_batches, remainder = np.split(np.concatenate(buffer), split_points)
            yield from full_batches
            buffer, num_buffered = [remainder], len(remainder)
    if num_buffered:
        yield np.concatenate(buffer)
