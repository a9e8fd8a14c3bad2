"""Sparse suffix sampling that finds every duplicate window of a fixed length.

Each window has an anchor, or minimizer: its short substring with the lowest hash. Identical windows
have the same anchor at the same offset, so sorting the suffixes that start at anchors groups them
together. Hashes are used only to select anchors; duplicates are confirmed by comparing bytes.

Consecutive windows that share an anchor form a segment, serialized as one sortable string: a type
byte, the suffix up to the segment's end, the segment's bytes before the anchor, and a trailer.
An anchor that is too frequent for one task is `hot`: each window around it is then emitted as a
separate suffix, which distributes the load across all tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from tillbook.llm.tasks import BLOCK_BYTES
from tillbook.llm.words import offsets, offsets_to_run_ids, run_starts, rolling_hashes

# Big-endian, so that origins sort bytewise by document, variant and start offset.
_ORIGIN = np.dtype([("document", ">u8"), ("variant", ">u4"), ("start", ">u4")])
_TRAILER = np.dtype([("lead", ">u2"), ("origin", _ORIGIN)])
_AT_ORIGIN = -_ORIGIN.itemsize
_AT_TRAILER = -_TRAILER.itemsize
_ANCHORED, _WHOLE = b"a", b"w"
_SIGN_BIT = np.uint64(1 << 63)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class DuplicateSpans:
    """Collects duplicate byte ranges, each relative to the origin of its source suffix."""

    def __init__(self):
        self._found: list[tuple[bytes, int, int]] = []

    def add(self, suffix: bytes, start: int = 0, end: int | None = None) -> None:
        """Record a duplicate range within a suffix's segment, by default the entire segment."""
        self._found.append(
            (suffix[_AT_ORIGIN:], start, end or len(suffix) - 1 + _AT_TRAILER)
        )

    def to_array(self) -> np.ndarray:
        """Return (document, variant, start, end) rows, merging overlapping or adjacent spans."""
        if not self._found:
            return np.empty((0, 4), np.int64)
        origins, starts, ends = zip(*self._found)
        origin = np.frombuffer(b"".join(origins), _ORIGIN)
        document = (origin["document"] ^ _SIGN_BIT).view(np.int64)
        offset = origin["start"].astype(np.int64)
        rows = np.column_stack(
            [document, origin["variant"], offset + starts, offset + ends]
        )
        rows = rows[np.lexsort(rows.T[::-1])]
        is_disjoint = (rows[1:, :2] != rows[:-1, :2]).any(axis=1) | (
            rows[1:, 2] > rows[:-1, 3]
        )
        group_starts = np.flatnonzero(np.append(True, is_disjoint))
        return np.column_stack(
            [rows[group_starts, :3], np.maximum.reduceat(rows[:, 3], group_starts)]
        )


@dataclass(frozen=True)
class SuffixScheme:
    """Extracts suffixes from texts and finds duplicates of `length` bytes in sorted suffixes."""

    length: int
    hot: frozenset[bytes] = frozenset()

    @property
    def anchor_bytes(self) -> int:
        """The anchor length. Longer anchors have fewer chance matches, but more are needed."""
        return max(1, self.length // 5)

    @property
    def bytes_per_suffix(self) -> float:
        """The mean distance between anchors in text without short repeating patterns."""
        return (self.length - self.anchor_bytes + 2) / 2

    def heads(self, suffixes: Iterable[bytes]) -> list[bytes]:
        """Return each suffix's head: the prefix two suffixes must share to have a common window."""
        widths = self._head_widths()
        return [suffix[: widths[suffix[0]]] for suffix in suffixes]

    def suffixes(
        self, texts: Sequence[bytes], documents: np.ndarray, variants: np.ndarray
    ) -> Iterator[list[bytes]]:
        """Yield the suffixes of `texts` in batches covering at most `BLOCK_BYTES` windows."""
        data = b"".join(texts)
        bounds = offsets([len(text) for text in texts])
        for base in range(0, len(data) - self.length + 1, BLOCK_BYTES):
            chunk = data[base : base + BLOCK_BYTES + self.length - 1]
            rows, starts, anchors, ends, is_whole = self._segments(chunk, bounds - base)
            trailers = np.empty(len(rows), _TRAILER)
            trailers["lead"] = anchors - starts
            origin = trailers["origin"]
            origin["document"] = documents[rows].view(np.uint64) ^ _SIGN_BIT
            origin["variant"], origin["start"] = (
                variants[rows],
                base + starts - bounds[rows],
            )
            fields = (
                is_whole,
                starts,
                anchors,
                ends,
                trailers.view(f"V{_TRAILER.itemsize}"),
            )
            yield [
                b"".join(
                    (
                        _WHOLE if whole else _ANCHORED,
                        chunk[anchor:end],
                        chunk[start:anchor],
                        trailer,
                    )
                )
                for whole, start, anchor, end, trailer in zip(
                    *(field.tolist() for field in fields)
                )
            ]

    def find_repeats(
        self, merged: Iterable[tuple[int, bytes]], spans: DuplicateSpans
    ) -> None:
        """Record in `spans` every window of the sorted suffixes that has an earlier occurrence."""
        widths = self._head_widths()
        group: list[bytes] = []
        for lcp, suffix in merged:
            if lcp >= widths[suffix[0]]:
                group.append(suffix)
                continue
            if len(group) > 1:
                self._compare(group, spans)
            group = [suffix]
        self._compare(group, spans)

    def _head_widths(self) -> dict[int, int]:
        return {_ANCHORED[0]: 1 + self.anchor_bytes, _WHOLE[0]: 1 + self.length}

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Return each window's anchor position, using a sliding minimum computed by doubling."""
        hashes = rolling_hashes(np.frombuffer(chunk, np.uint8), self.anchor_bytes)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        num_candidates = self.length - self.anchor_bytes + 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & _POSITION_MASK).view(np.int64)

    def _segments(self, chunk: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, start, anchor, end and hot-anchor window flag."""
        anchors = self._anchors(chunk)
        rows = offsets_to_run_ids(bounds.clip(0, len(anchors)))
        crosses_texts = np.arange(len(anchors)) + self.length > bounds[1:][rows]
        anchors[crosses_texts] = -1
        starts = np.flatnonzero(run_starts(anchors))
        num_windows = np.diff(starts, append=len(anchors))
        starts, num_windows = (
            starts[~crosses_texts[starts]],
            num_windows[~crosses_texts[starts]],
        )
        is_hot = np.zeros(len(starts), bool)
        if self.hot:
            width = self.anchor_bytes
            positions = anchors[starts].tolist()
            is_hot[:] = [
                _ANCHORED + chunk[pos : pos + width] in self.hot for pos in positions
            ]
        split_offsets = offsets(np.where(is_hot, num_windows, 1))
        segment_ids = offsets_to_run_ids(split_offsets)
        is_whole = is_hot[segment_ids]
        starts = (
            starts[segment_ids]
            + np.arange(len(segment_ids))
            - split_offsets[segment_ids]
        )
        ends = (
            starts + np.where(is_whole, 1, num_windows[segment_ids]) + self.length - 1
        )
        return (
            rows[starts],
            starts,
            np.where(is_whole, starts, anchors[starts]),
            ends,
            is_whole,
        )

    def _compare(self, group: list[bytes], spans: DuplicateSpans) -> None:
        """Record windows that also occur in an earlier segment, among suffixes sharing a head."""
        distinct = deduplicate_suffixes(group, spans)
        if len(distinct) < 2:
            return
        length, seen = self.length, set()
        for suffix in sorted(distinct, key=lambda suffix: suffix[_AT_ORIGIN:]):
            lead_start = _AT_TRAILER - int.from_bytes(
                suffix[_AT_TRAILER:_AT_ORIGIN], "big"
            )
            segment = suffix[lead_start:_AT_TRAILER] + suffix[1:lead_start]
            windows = [
                segment[pos : pos + length] for pos in range(len(segment) - length + 1)
            ]
            # Every window in a segment contains its anchor, so the duplicates form a single span.
            if duplicate_starts := [
                pos for pos, window in enumerate(windows) if window in seen
            ]:
                spans.add(suffix, duplicate_starts[0], duplicate_starts[-1] + length)
            seen.update(windows)


def segment_hash(suffix: bytes) -> int:
    """Hash a suffix, excluding its origin."""
    return crc32(suffix[:_AT_ORIGIN])


def deduplicate_suffixes(
    suffixes: Iterable[bytes], spans: DuplicateSpans
) -> list[bytes]:
    """Keep each segment's first occurrence in sorted `suffixes` and record the rest in `spans`."""
    distinct, previous_segment = [], None
    for suffix in suffixes:
        if (segment := suffix[:_AT_ORIGIN]) != previous_segment:
            distinct.append(suffix)
            previous_segment = segment
        elif suffix != distinct[-1]:
            spans.add(suffix)
    return distinct
