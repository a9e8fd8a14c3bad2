"""Vectorized tokenization and 64-bit hashing of characters, words and n-grams in a text batch."""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from tillbook.llm.tasks import BLOCK_BYTES

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_CHUNK_SIZE = 2 * BLOCK_BYTES


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of `2 ** bits` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(run_offsets: np.ndarray) -> np.ndarray:
    """Return the run ID of each element, given the run offsets."""
    return np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a mask of the code points that match a regex character class."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    mask = np.zeros(len(points), bool)
    for match in regex.finditer(
        f"{pattern}+", points.tobytes().decode("utf-32-le", "replace")
    ):
        mask[match.start() : match.end()] = True
    return mask


@cache
def folding(pattern: str) -> np.ndarray:
    """Build a lookup table mapping code points in a character class to lowercase, others to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(character_class(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(point).lower()[0]) for point in uppercase]
    return table * character_class(pattern)


@cache
def _power_tables() -> tuple[np.ndarray, ...]:
    """Precompute the powers of the hash base and their modular inverses for one chunk."""
    return tuple(
        np.cumprod(np.full(_HASH_CHUNK_SIZE, _base_power(step))) for step in (1, -1)
    )


def _base_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(GOLDEN_RATIO_64), exponent, 1 << 64))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables()[0][: len(values)], out=sums[1:])
    return sums


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` values in a single block."""
    sums = _prefix_sums(values)
    return mix64(
        (sums[width:] - sums[:-width]) * _power_tables()[1][: len(sums) - width]
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each `values[start:end]`.

    Spans must be sorted. Each hash is a difference of prefix sums, computed one chunk at a time.
    """
    if len(values) < _HASH_CHUNK_SIZE:
        sums = _prefix_sums(values)
        return mix64(
            (sums.take(ends) - sums.take(starts)) * _power_tables()[1].take(starts)
        )
    hashes, scales = np.zeros((2, len(starts)), np.uint64)
    carry = np.zeros(1, np.uint64)
    for offset in range(0, len(values) + 1, _HASH_CHUNK_SIZE):
        sums = _prefix_sums(values[offset : offset + _HASH_CHUNK_SIZE])
        chunk_scale = _base_power(offset)
        start_slice, end_slice = (
            slice(*np.searchsorted(pos, [offset, offset + _HASH_CHUNK_SIZE]))
            for pos in (starts, ends)
        )
        hashes[start_slice] -= sums[starts[start_slice] - offset] * chunk_scale + carry
        hashes[end_slice] += sums[ends[end_slice] - offset] * chunk_scale + carry
        scales[start_slice] = _power_tables()[1][
            starts[start_slice] - offset
        ] * _base_power(-offset)
        carry += sums[-1:] * chunk_scale
    return mix64(hashes * scales)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of `values`. Only the high bits of the result are well mixed."""
    count = max(len(values) - n + 1, 0)
    hashes = np.full(count, n << 32, np.uint64)
    for shift in range(n):
        hashes += values[shift : shift + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


class Words(NamedTuple):
    """Word spans for a batch of texts, joined and padded with spaces in `points`."""

    points: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], pattern: str = WORD_CHARACTERS) -> "Words":
        """Tokenize texts into runs of `pattern`. Text i has words `bounds[i]:bounds[i + 1]`."""
        points = code_points(" ".join(["", *texts, ""]))
        folded = folding(pattern).take(points)
        is_word_char = folded != 0
        edges = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        bounds = np.searchsorted(edges[::2], offsets([len(text) + 1 for text in texts]))
        return cls(points, folded, edges[::2], edges[1::2], bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each lowercased word."""
        return span_hashes(self.folded, self.starts, self.ends)
