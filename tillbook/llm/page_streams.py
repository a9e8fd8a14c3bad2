"""Token streams and suffix arrays for detecting boilerplate across a host's pages."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillbook.llm.html_blocks import Block, BlockKind, PageRegion
from tillbook.llm.tasks import BLOCK_BYTES, slice_by_size
from tillbook.llm.words import (
    ngram_hashes,
    mix64,
    offsets,
    offsets_to_run_ids,
    run_starts,
    span_hashes,
)

_BLOCK_METADATA_DTYPE = np.dtype(
    list(zip(Block._fields[1:], ("<u4", "<u4", "u1", "u1", "?")))
)
# Minimum page count and fraction of pages for text inside the article to count as boilerplate.
_SITEWIDE_PAGES, _SITEWIDE_SHARE = 5, 0.9
# A block's page frequency is the highest one reached by at least this fraction of its words.
_COVERAGE_THRESHOLD = 0.7


def pack_blocks(blocks: list[Block]) -> tuple[str, bytes]:
    """Serialize a page's blocks to newline-terminated text and binary metadata."""
    metadata = np.array([block[1:] for block in blocks], _BLOCK_METADATA_DTYPE)
    return "".join(block.text + "\n" for block in blocks), metadata.tobytes()


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling, breaking ties by position.

    Also return a mask of the suffixes that differ from their predecessor within `depth` tokens.
    """
    bits = len(tokens).bit_length()
    keys, prefix_len = tokens, 1
    while True:
        order = np.argsort(keys)
        is_group_start = run_starts(keys[order])
        ranks = np.cumsum(is_group_start)
        if prefix_len >= depth:
            return np.sort(ranks << bits | order) & ((1 << bits) - 1), is_group_start
        step = min(prefix_len, depth - prefix_len)
        suffix_ranks = np.zeros(len(tokens) + step, np.int64)
        suffix_ranks[order] = ranks
        keys = suffix_ranks[:-step] << bits | suffix_ranks[step:]
        prefix_len = prefix_len + step


class PageStream:
    """Concatenated tokens of a batch of pages: each block's words, then its element path.

    A run is an n-gram of `length` tokens within one page. Longer repeats are chains of n-grams.
    """

    def __init__(self, pages: pa.Table, length: int):
        self._texts = pages["text"].cast(pa.binary()).to_pylist()
        self._length = length
        metadata = pages["marks"].to_pylist()
        self._marks = np.frombuffer(b"".join(metadata), _BLOCK_METADATA_DTYPE)
        self._page_blocks = offsets(
            [len(page) // _BLOCK_METADATA_DTYPE.itemsize for page in metadata]
        )
        words, is_block_end = map(np.concatenate, zip(*self._words()))
        block_ends = np.flatnonzero(is_block_end) + 1
        self._tokens = np.insert(
            words, block_ends, mix64(self._marks["path"].astype(np.uint64))
        )
        self._block_tokens = offsets(np.diff(block_ends, prepend=0) + 1)
        self._pages = offsets_to_run_ids(self._block_tokens[self._page_blocks])
        self._runs = ngram_hashes(self._tokens, length).view(np.int64)
        num_ngrams = len(self._runs)
        self._is_run = np.zeros(len(self._tokens), bool)
        self._is_run[:num_ngrams] = (
            self._pages[:num_ngrams] == self._pages[length - 1 :]
        )

    def repeated_runs(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams that occur on at least `min_pages` pages, and their page counts."""
        order, is_group_start = suffix_array(self._tokens, self._length)
        is_valid = self._is_run[order]
        groups = np.cumsum(is_group_start)[is_valid]
        order = order[is_valid]
        page_counts = np.bincount(
            groups[run_starts(groups) | run_starts(self._pages[order])]
        )
        selected = run_starts(groups) & (page_counts[groups] >= min_pages)
        return self._runs[order[selected]], page_counts[groups[selected]]

    def count_pages(self, ngrams: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each n-gram. `ngrams` must be sorted."""
        positions, ngram_indices = self._find(ngrams)
        occurrences = np.sort(self._pages[positions] * len(ngrams) + ngram_indices)
        distinct = occurrences[run_starts(occurrences)]
        return np.bincount(distinct % max(len(ngrams), 1), minlength=len(ngrams))

    def main_texts(
        self, ngrams: np.ndarray, page_counts: np.ndarray, num_host_pages: int
    ) -> Iterator[bytes]:
        """Yield each page's main text, given the host's sorted n-grams and their page counts."""
        page_freqs = self._block_spread(ngrams, page_counts)
        sitewide_threshold = max(_SITEWIDE_PAGES, _SITEWIDE_SHARE * num_host_pages)
        metadata = self._marks.tolist()
        bounds = self._page_blocks.tolist()
        for text, start, end in zip(self._texts, bounds, bounds[1:]):
            blocks = [
                Block(line, *fields)
                for line, fields in zip(text.split(b"\n"), metadata[start:end])
            ]
            yield b"\n".join(
                _select_main_blocks(blocks, page_freqs[start:end], sitewide_threshold)
            )

    def _words(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.array([len(text) for text in self._texts])
        for chunk in slice_by_size(sizes, BLOCK_BYTES):
            data = np.frombuffer(b"".join(self._texts[chunk]), np.uint8)
            ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
            starts = np.append(0, ends + 1)[:-1]
            yield span_hashes(data, starts, ends), data[ends] == ord("\n")

    def _find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in the sorted `ngrams`."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[ngrams >> 48] = True
        positions = np.flatnonzero(
            prefilter[self._runs >> 48] & self._is_run[: len(self._runs)]
        )
        ngram_indices = np.searchsorted(ngrams, self._runs[positions]).clip(
            max=len(ngrams) - 1
        )
        matches = ngrams[ngram_indices] == self._runs[positions]
        return positions[matches], ngram_indices[matches]

    def _block_spread(self, ngrams: np.ndarray, page_counts: np.ndarray) -> list[int]:
        """Return each block's page frequency, based on the n-grams that cover most of its words."""
        positions, ngram_indices = self._find(ngrams)
        token_freqs = np.zeros(len(self._tokens), np.int64)
        for shift in range(self._length):
            token_freqs[positions + shift] = np.maximum(
                token_freqs[positions + shift], page_counts[ngram_indices]
            )
        starts = self._block_tokens[:-1]
        ends = self._block_tokens[1:]
        token_freqs[ends - 1] = 0
        bits = int(token_freqs.max(initial=0)).bit_length()
        sorted_freqs = np.sort(
            offsets_to_run_ids(self._block_tokens) << bits | token_freqs
        ) & ((1 << bits) - 1)
        return sorted_freqs[
            ends - np.ceil((ends - starts - 1) * _COVERAGE_THRESHOLD).astype(int)
        ].tolist()


def _select_main_blocks(
    blocks: list[Block], page_freqs: list[int], sitewide_threshold: float
) -> list[bytes]:
    """Return the text of the blocks not identified as boilerplate by markup or repetition.

    The body is the element path with the most page-specific text. A block is boilerplate only if
    it occurs on more pages than the body, so an article keeps its text when the host serves
    duplicates of it. Inside the article span it must also be sitewide, which preserves passages
    quoted by several articles. Without article markup, that span is the title and the body's parent.
    """
    has_article = any(block.zone == PageRegion.ARTICLE for block in blocks)
    region = PageRegion.ARTICLE if has_article else PageRegion.UNMARKED
    candidates = [
        (block, freq) for block, freq in zip(blocks, page_freqs) if block.zone == region
    ]
    weights = Counter()
    for block, freq in candidates:
        block_weight = (not block.is_links) * len(block.text) / max(freq, 1) ** 2
        weights[block.path, block.parent] += block_weight
    if not weights:
        return []
    (body_path, parent_path), body_weight = weights.most_common(1)[0]
    body_freqs = sorted(freq for block, freq in candidates if block.path == body_path)
    median_freq = body_freqs[(len(body_freqs) - 1) // 2]
    body_indices = [
        i
        for i, (block, _) in enumerate(candidates)
        if parent_path in (block.path, block.parent)
    ]
    article_span = (
        range(len(candidates))
        if has_article
        else range(body_indices[0], body_indices[-1] + 1)
    )

    def is_content(i: int, block: Block, freq: int) -> bool:
        is_prose = block.path == body_path or block.kind != BlockKind.CONTAINER
        if i in article_span and is_prose and (has_article or body_weight):
            return freq <= median_freq or freq < sitewide_threshold
        return (
            (i in article_span or block.kind == BlockKind.TITLE)
            and freq <= median_freq
            and not block.is_links
        )

    return [
        entry[0].text for i, entry in enumerate(candidates) if is_content(i, *entry)
    ]
