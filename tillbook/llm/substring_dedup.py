"""Exact substring deduplication using a distributed merge sort of suffixes.

Tasks sort a sparse set of suffixes (see `suffixes`) into front-coded runs, one per bucket of
suffix heads. Spark shuffles the runs, then a loser tree merges each bucket's runs and reports the
common prefixes that identify duplicates. No stage writes to more than `fan_out` buckets: a corpus
that needs more goes through additional merge and repartition levels. Each level keeps only the
first occurrence of identical segments, so a heavily duplicated passage does not cause task skew.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import settle, unpack_row, wrap
from tillbook.llm.sorted_runs import MAX_STRING_BYTES, front_encode, merge
from tillbook.llm.suffixes import (
    DuplicateSpans,
    SuffixScheme,
    deduplicate_suffixes,
    segment_hash,
)
from tillbook.llm.tasks import (
    Batches,
    map_blocks,
    task_count,
    apply_text_udf,
    encode_utf8,
)
from tillbook.llm.words import mix64
from tillbook.operators.joins import join_salted

_Partitioner = Callable[[Iterable[bytes]], pa.RecordBatch]

_RUN_DDL = "bucket int, run binary, spans binary"
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "spans": pa.binary()}
)
_SPAN_COLUMNS = ["document", "variant", "start", "end"]
# Expected number of sampled occurrences of an anchor that would fill half a bucket.
_HOT_ANCHOR_SAMPLE_COUNT = 50
_MAX_HOT_ANCHORS = 1_000_000


def remove_repeats(
    docs: DataFrame, length: int = 100, run_suffixes: int = 150_000, fan_out: int = 512
) -> DataFrame:
    """Deduplicate substrings of `text`, adding `removed` byte spans, `kept_bytes` and `kept_text`.

    A byte is removed if it lies in a substring of `length` bytes that also occurs earlier: under a
    smaller `doc_id`, or at a lower offset in the same text. Spans are maximal, sorted and
    half-open. `kept_text` also drops partially removed multi-byte characters. Existing columns
    with these three names are overwritten.

    Null texts are treated as empty, long texts are not truncated, and null ids sort last. Rows
    with the same id and text count as one document; different texts with the same id are ordered
    by CRC-32. Empty input returns no rows. `run_suffixes` is the number of suffixes a task buffers
    in memory. Neither it nor `fan_out` affects the result.
    """
    if not 1 <= length <= MAX_STRING_BYTES // 4 or fan_out < 2:
        raise ValueError(
            f"length must be 1 to {MAX_STRING_BYTES // 4}, and fan_out 2 or more"
        )
    keyed_df = wrap(
        docs,
        document=F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        variant=F.crc32(encode_utf8("text")),
    )
    texts = keyed_df.select(
        "document", "variant", encode_utf8("row.text").alias("text")
    )
    spans = _find_repeated_spans(texts, SuffixScheme(length), run_suffixes, fan_out)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    doc_spans = settle(spans.groupBy("document", "variant").agg(sorted_spans))
    schema = "removed array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
    # Salt by partition id, which spreads out even rows that are identical in every column.
    joined_df = join_salted(
        keyed_df, doc_spans, ["document", "variant"], F.spark_partition_id(), "left"
    )
    deduped_df = joined_df.select(
        "row", apply_text_udf(_remove_spans, schema, "row.text", "spans").alias("cut")
    )
    output_columns = ("removed", "kept_bytes", "kept_text")
    return unpack_row(
        deduped_df, **{name: F.col("cut")[name] for name in output_columns}
    )


def _find_repeated_spans(
    texts: DataFrame, scheme: SuffixScheme, run_suffixes: int, fan_out: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        parallelism, math.ceil(total_bytes / scheme.bytes_per_suffix / run_suffixes)
    )
    scheme = replace(scheme, hot=_find_hot_anchors(texts, scheme, run_suffixes / 2))
    width = 1
    while width * fan_out < buckets:
        width *= fan_out
    partitioner = partial(_partition_suffixes, scheme, buckets)
    build_runs = partial(
        _build_initial_runs, scheme, run_suffixes, partial(partitioner, width)
    )
    runs = map_blocks(texts, build_runs, _RUN_DDL)
    while width > 1:
        width //= fan_out
        runs = _apply_per_bucket(
            runs, buckets, partial(_merge_runs, partial(partitioner, width)), _RUN_DDL
        )
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    return _apply_per_bucket(runs, buckets, partial(_read_repeats, scheme), schema)


def _apply_per_bucket(
    runs: DataFrame, buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    partitioned_df = runs.repartitionById(
        task_count(runs.sparkSession, buckets), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda rows: func(rows), schema
    )


def _find_hot_anchors(
    texts: DataFrame, scheme: SuffixScheme, threshold: float
) -> frozenset[bytes]:
    """Estimate from a sample which anchors have more than `threshold` distinct segments.

    Hot anchors are used only to reduce bucket skew and do not affect the result.
    """
    fraction = min(1, _HOT_ANCHOR_SAMPLE_COUNT / threshold)

    def extract_heads(blocks: Batches) -> Batches:
        for suffixes in _iter_suffixes(scheme, blocks):
            heads = pa.array(scheme.heads(suffixes), pa.binary())
            segment_hashes = pa.array(map(segment_hash, suffixes), pa.int64())
            yield pa.record_batch({"head": heads, "segment": segment_hashes})

    sample_df = texts.filter(
        F.pmod(F.xxhash64("document"), F.lit(1 << 30)) < fraction * (1 << 30)
    )
    hot_anchors_df = (
        map_blocks(sample_df, extract_heads, "head binary, segment long")
        .groupBy("head")
        .agg(F.count_distinct("segment").alias("count"))
        .filter(F.col("count") > fraction * threshold)
        .orderBy(F.desc("count"), "head")
        .limit(_MAX_HOT_ANCHORS)
    )
    return frozenset(hot_anchors_df.toArrow()["head"].to_pylist())


def _iter_suffixes(scheme: SuffixScheme, blocks: Batches) -> Iterator[list[bytes]]:
    for block in blocks:
        keys = block["document"].to_numpy(), block["variant"].to_numpy()
        yield from scheme.suffixes(block["text"].to_pylist(), *keys)


def _build_initial_runs(
    scheme: SuffixScheme, run_suffixes: int, split: _Partitioner, blocks: Batches
) -> Batches:
    buffer: list[bytes] = []
    for suffixes in _iter_suffixes(scheme, blocks):
        buffer += suffixes
        if len(buffer) >= run_suffixes:
            yield split(sorted(buffer))
            buffer = []
    if buffer:
        yield split(sorted(buffer))


def _partition_suffixes(
    scheme: SuffixScheme, buckets: int, width: int, suffixes: Iterable[bytes]
) -> pa.RecordBatch:
    """Deduplicate sorted suffixes and hash-partition them into one run per `width` buckets.

    Each run is assigned to an arbitrary bucket in its range. Any duplicate spans found are emitted
    in a separate row.
    """
    spans = DuplicateSpans()
    distinct = deduplicate_suffixes(suffixes, spans)
    hashes = mix64(
        np.fromiter(map(crc32, scheme.heads(distinct)), np.uint64, len(distinct))
    )
    runs = defaultdict(list)
    for base_bucket, suffix in zip(
        (hashes % buckets // width * width).tolist(), distinct
    ):
        runs[base_bucket].append(suffix)
    rows = [
        {
            "bucket": base_bucket + crc32(run[0]) % min(width, buckets - base_bucket),
            "run": front_encode(run),
        }
        for base_bucket, run in runs.items()
    ]
    if encoded_spans := spans.to_array().tobytes():
        rows.append({"bucket": crc32(encoded_spans) % buckets, "spans": encoded_spans})
    return pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)


def _merge_runs(split: _Partitioner, rows: pa.Table) -> pa.Table:
    merged = merge(rows["run"].drop_null().to_pylist())
    span_rows = rows.filter(rows["spans"].is_valid()).cast(_RUN_SCHEMA)
    return pa.Table.from_batches(
        [split(suffix for _, suffix in merged), *span_rows.to_batches()]
    )


def _read_repeats(scheme: SuffixScheme, rows: pa.Table) -> pa.Table:
    spans = DuplicateSpans()
    scheme.find_repeats(merge(rows["run"].drop_null().to_pylist()), spans)
    upstream_spans = np.frombuffer(
        b"".join(rows["spans"].drop_null().to_pylist()), np.int64
    )
    all_spans = np.vstack(
        [upstream_spans.reshape(-1, len(_SPAN_COLUMNS)), spans.to_array()]
    )
    return pa.table(list(all_spans.T), _SPAN_COLUMNS)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    removed, kept_bytes, kept_texts = [], [], []
    for scalar, text_spans in zip(texts, spans):
        text, bounds = scalar.as_py(), [0]
        if text_spans.is_valid:
            for start, end in zip(
                *(field.to_pylist() for field in text_spans.values.flatten())
            ):
                if len(bounds) > 1 and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += start, end
        fragments = [
            text[start:end]
            for start, end in zip(bounds[::2], [*bounds[1::2], len(text)])
        ]
        removed.append(list(zip(bounds[1::2], bounds[2::2])))
        kept_bytes.append(b"".join(fragments))
        kept_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(removed, span_list_type), pa.array(kept_bytes), pa.array(kept_texts)],
        ["removed", "kept_bytes", "kept_text"],
    )
