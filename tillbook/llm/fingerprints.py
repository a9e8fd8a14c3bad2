"""Locality-sensitive text fingerprints: similar texts get similar quartile bucket digests.

The scheme follows Oliver et al., "TLSH - A Locality Sensitive Hash" (2013), with multiplicative
hashes and a custom layout. Byte triplets from a sliding five-byte window are counted in 256
buckets. The digest is 132 hex digits: the log-scaled length (2), the ratios of the first and
second quartiles of the counts to the third (1 each), then the high bits (64) and the low bits (64)
of each bucket's quartile code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.tasks import BLOCK_BYTES, apply_text_udf
from tillbook.llm.words import mix64, offsets, offsets_to_run_ids, top_bits

# Distances are capped at the expected bucket distance between two random digests.
MAX_DISTANCE = 416

_BUCKET_BITS = 8
_BUCKETS = 1 << _BUCKET_BITS
_WINDOW = 5
# Bitmasks that select a window's first byte and each pair of the other four.
_TRIPLETS = [
    np.uint64(0xFF | 0xFF << 8 * second | 0xFF << 8 * third)
    for third in range(2, _WINDOW)
    for second in range(1, third)
]
_MULTIPLIERS = mix64(np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint64)) | 1
_LENGTH_STEP = 1.25
_HEADER_DIGITS = 4
_STEP_PENALTY = 12


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text's UTF-8 bytes.

    Equal texts have equal digests. Null is treated as empty, and any text length is supported.
    A digest depends only on its text, so duplicate rows and empty tables need no special handling.
    """
    return apply_text_udf(_compute_digests, "string", text)


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DISTANCE`; null if either is null.

    Each bucket adds 1, 2 or 6 for a difference of one, two or three quartiles. The length and the
    quartile ratios each add 1 for the first step of difference and 12 for each further step.
    """
    total = F.lit(0)
    for start, digits in ((0, 2), (2, 1), (3, 1)):
        steps = F.abs(_number(left, start, digits) - _number(right, start, digits))
        total += F.greatest(steps, (steps - 1) * _STEP_PENALTY + 1)
    plane_digits = _BUCKETS // 4
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + plane_digits, 16):
        high = _number(left, start, 16)
        low = _number(left, start + plane_digits, 16)
        high_differs = high.bitwiseXOR(_number(right, start, 16))
        low_differs = low.bitwiseXOR(_number(right, start + plane_digits, 16))
        two_apart = high_differs.bitwiseAND(F.bitwise_not(low_differs))
        outer_quartile = F.bitwise_not(high.bitwiseXOR(low))
        three_apart = high_differs.bitwiseAND(low_differs).bitwiseAND(outer_quartile)
        total += (
            F.bit_count(low_differs)
            + 2 * F.bit_count(two_apart)
            + 5 * F.bit_count(three_apart)
        )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right), F.least(total, F.lit(MAX_DISTANCE))
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity score from 0 (as different as random digests) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Count each text's triplets per bucket. Texts are zero-padded to fill the edge windows."""
    padding = bytes(_WINDOW - 1)
    bounds = offsets([len(text) + len(padding) for text in texts])
    data = padding.join([b"", *texts, bytes(8)])
    windows = np.ndarray(bounds[-1], "<u8", data, strides=1)
    counts = np.zeros(len(texts) * _BUCKETS, np.int64)
    for start in range(0, len(windows), BLOCK_BYTES):
        batch = windows[start : start + BLOCK_BYTES].copy()
        row_offsets = (
            offsets_to_run_ids(bounds.clip(start, start + BLOCK_BYTES)) << _BUCKET_BITS
        )
        for mask, multiplier in zip(_TRIPLETS, _MULTIPLIERS):
            buckets = top_bits((batch & mask) * multiplier, _BUCKET_BITS)
            counts += np.bincount(buckets + row_offsets, minlength=len(counts))
    return counts.reshape(-1, _BUCKETS)


def _number(digest: Column | str, start: int, digits: int) -> Column:
    return F.conv(F.substring(digest, start + 1, digits), 16, -10).cast("long")


def _compute_digests(block: pa.Array) -> pa.Array:
    texts = block.to_pylist()
    counts = bucket_counts(texts)
    quartiles = np.sort(counts)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = sum(counts > quartiles[:, [n]] for n in range(3))
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_lengths = np.log1p([len(text) for text in texts]) / np.log(_LENGTH_STEP)
    header = np.column_stack([log_lengths, ratios[:, 0] << 4 | ratios[:, 1]]).astype(
        np.uint8
    )
    digests = np.hstack(
        [header, np.packbits(codes >> 1, axis=1), np.packbits(codes & 1, axis=1)]
    )
    return pa.array([digest.tobytes().hex() for digest in digests])
