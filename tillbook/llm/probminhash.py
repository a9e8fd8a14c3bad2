"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Based on Ertl, "ProbMinHash" (2020). Each shingle is a Poisson process whose rate is its weight, and
each arrival is assigned to a random signature slot. A slot keeps the earliest shingle, so two texts
match in a slot with probability equal to their similarity. Sampling stops for a shingle once its
arrival time exceeds that of every slot of its text, which takes about one arrival for a long text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tillbook.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    ngram_hashes,
    mix64,
    offsets,
    offsets_to_run_ids,
    run_starts,
)


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], words_per_shingle: int) -> "Shingles":
        """Build lowercase word shingles, weighting a shingle that occurs n times by 1 + ln(n).

        A text with too few words gets a single shingle of all its words. A text with no words gets
        a single shingle of its raw characters.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        ngrams = mix64(ngram_hashes(hashes, words_per_shingle))
        per_text = []
        for text, start, end in zip(
            texts, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            if end - start >= words_per_shingle:
                per_text.append(np.sort(ngrams[start : end - words_per_shingle + 1]))
            else:
                content = hashes[start:end].tobytes() or text.encode()
                per_text.append(
                    np.array([xxhash.xxh3_64_intdigest(content)], np.uint64)
                )
        all_shingles = np.concatenate(per_text)
        bounds = offsets([len(shingles) for shingles in per_text])
        is_new = run_starts(all_shingles)
        is_new[bounds[:-1]] = True
        first_indices = np.flatnonzero(is_new)
        weights = 1 + np.log(np.diff(first_indices, append=len(all_shingles)))
        bounds = np.searchsorted(first_indices, bounds)
        totals = np.add.reduceat(weights, bounds[:-1])
        return cls(
            all_shingles[first_indices],
            weights / np.repeat(totals, np.diff(bounds)),
            bounds,
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return each text's ProbMinHash signature: the earliest-arriving shingle in each slot."""
        num_texts = len(self.bounds) - 1
        min_times = np.full(num_texts * num_slots, np.inf)
        signatures = np.zeros(num_texts * num_slots, np.uint64)
        rows = offsets_to_run_ids(self.bounds)
        hashes = self.hashes
        rates = self.weights
        last_times, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            # Shingles of short texts need many arrivals, so draw more on each iteration.
            draw_ids = np.arange(
                num_drawn + 1, num_drawn + 2 + num_drawn // 2, dtype=np.uint64
            )[:, None]
            random_bits = mix64(hashes + draw_ids * GOLDEN_RATIO_64)
            intervals = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)) / rates
            )
            times = last_times + (
                np.cumsum(intervals, axis=0) if len(draw_ids) > 1 else intervals
            )
            slot_ids = rows * num_slots + (
                (random_bits & 0xFFFFFF) * num_slots >> 24
            ).view(np.int64)
            np.minimum.at(min_times, slot_ids.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[slot_ids] == times)
            signatures[slot_ids.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(num_texts, num_slots).max(axis=1)[rows]
            )
            rows = rows[active]
            hashes = hashes[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_drawn += len(draw_ids)
        return signatures.reshape(num_texts, num_slots)

    def band_keys(self, num_bands: int, slots_per_band: int) -> np.ndarray:
        """Return one hash per LSH band of each text's signature."""
        num_slots = num_bands * slots_per_band
        slot_hashes = mix64(
            self.signatures(num_slots)
            + np.arange(num_slots, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (
            slot_hashes.reshape(-1, num_bands, slots_per_band)
            .sum(axis=2)
            .view(np.int64)
        )


def probability_jaccard(x_weights: np.ndarray, y_weights: np.ndarray) -> float:
    """Compute the exact similarity of two texts from their weights for the shingles they share.

    The similarity is the sum over shared i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    order = np.argsort(x_weights / y_weights)
    x, y = x_weights[order], y_weights[order]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
