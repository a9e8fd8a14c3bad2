"""Extract the main text of web pages by detecting content repeated across a host's pages.

A host's pages are concatenated into a token stream, and a suffix array finds the token n-grams
that occur on many distinct pages. Blocks covered by these n-grams are boilerplate. Markup
heuristics handle what repetition cannot: user comments, rotating ads, and single-page hosts.

A large host is hash-partitioned into slices, each with its own suffix array. A slice emits as
candidates the n-grams that reach half the minimum page frequency locally, so an n-gram that is
frequent across the host has at least half its required page count reported. Only these candidates,
whose number does not grow with the host, are then counted in all slices, and every page is
filtered using the host-level counts.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import join_lookup, settle
from tillbook.llm.html_blocks import parse_blocks
from tillbook.llm.page_streams import PageStream, pack_blocks
from tillbook.llm.tasks import Batches, decode_utf8, map_blocks, task_count, encode_utf8

_PARSED_SCHEMA = (
    "page_id long, url binary, host long, host_pages long, slices int, slice int, "
    "text string, marks binary"
)
_NGRAM_COUNTS_SCHEMA = "host long, host_pages long, slices int, run long, pages long"
_SLICES_PER_TASK = 3


def extract_main_text(
    pages: DataFrame,
    run_tokens: int = 5,
    min_share: float = 0.01,
    slice_bytes: int = 2_000_000,
) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. An n-gram of `run_tokens` tokens is frequent if it occurs on at least
    `min_share` of its host's pages, with a minimum of two. A slice holds about `slice_bytes` of
    HTML and never emits a candidate that occurs on only one of its pages.

    Null or empty HTML yields empty text. A page whose URL is null or has no host is treated as
    its own host. Each input row produces one output row, including duplicates, and other columns
    are ignored. Long pages are not truncated, and empty input returns no rows.
    """
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        _host_key().alias("host"),
        encode_utf8("html").alias("text"),
    )
    host_bytes = F.sum(F.length("text") + 64).alias("size")
    hosts_df = settle(
        keyed_df.groupBy("host").agg(F.count("*").alias("host_pages"), host_bytes)
    )
    required_slices = F.ceil(F.col("size") / slice_bytes).cast("int")
    large_hosts_df = hosts_df.filter(required_slices > 1).select(
        "host", "host_pages", required_slices.alias("slices")
    )
    total_bytes = hosts_df.agg(F.sum("size")).first()[0] or 0
    num_slices = F.coalesce("slices", F.lit(1))
    sliced_df = join_lookup(
        keyed_df, large_hosts_df, "host", F.spark_partition_id()
    ).select(
        "page_id",
        "url",
        "host",
        "host_pages",
        num_slices.alias("slices"),
        F.pmod(F.hash("page_id", "url", F.spark_partition_id()), num_slices).alias(
            "slice"
        ),
        "text",
    )
    num_partitions = task_count(
        pages.sparkSession, total_bytes / (_SLICES_PER_TASK * slice_bytes)
    )
    parsed_df = map_blocks(sliced_df, _parse_pages, _PARSED_SCHEMA).repartition(
        num_partitions, "host", "slice"
    )

    def apply_cogrouped(
        ngrams_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        ngrams_by_slice = ngrams_df.withColumn("slice", slice_ids).groupBy(
            "host", "slice"
        )
        cogrouped = parsed_df.groupBy("host", "slice").cogroup(ngrams_by_slice)
        return cogrouped.applyInArrow(
            lambda left, right: func(run_tokens, left, right), schema
        )

    # All three passes reuse the same shuffle output of the parsed pages.
    slice_candidates_df = parsed_df.groupBy("host", "slice").applyInArrow(
        lambda table: _find_candidate_ngrams(run_tokens, min_share / 2, table),
        _NGRAM_COUNTS_SCHEMA,
    )
    min_pages = min_share / 2 * F.coalesce("host_pages", F.lit(0))
    candidates_df = _sum_counts_by_host(slice_candidates_df).filter(
        F.col("pages") >= min_pages
    )
    totals_df = _sum_counts_by_host(
        apply_cogrouped(candidates_df, _count_candidate_pages, _NGRAM_COUNTS_SCHEMA)
    )
    texts_df = apply_cogrouped(
        totals_df,
        partial(_extract_slice_text, min_share),
        "page_id long, url binary, text binary",
    )
    return texts_df.select(
        "page_id", F.col("url").cast("string"), F.col("text").cast("string")
    )


def _host_key() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)"
    host = F.regexp_extract(F.lower("url"), host_pattern, 1)
    return F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("page_id", "url"))


def _parse_pages(blocks: Batches) -> Batches:
    for batch in blocks:
        texts, block_metadata = zip(
            *(pack_blocks(parse_blocks(page)) for page in decode_utf8(batch["text"]))
        )
        parsed = batch.drop_columns("text").append_column("text", pa.array(texts))
        yield parsed.append_column("marks", pa.array(block_metadata))


def _sum_counts_by_host(df: DataFrame) -> DataFrame:
    return df.groupBy("host", "host_pages", "slices", "run").agg(
        F.sum("pages").alias("pages")
    )


def _build_host_counts(
    own: pa.Table, ngrams: np.ndarray, pages: np.ndarray
) -> pa.Table:
    keys = {
        name: pa.repeat(own[name][0], len(ngrams))
        for name in ("host", "host_pages", "slices")
    }
    return pa.table({**keys, "run": ngrams, "pages": pages})


def _find_candidate_ngrams(
    run_tokens: int, min_share: float, own: pa.Table
) -> pa.Table:
    return _build_host_counts(
        own, *PageStream(own, run_tokens).repeated_runs(max(2, min_share * len(own)))
    )


def _count_candidate_pages(
    run_tokens: int, own: pa.Table, nominees: pa.Table
) -> pa.Table:
    """Count the pages in a slice that contain each candidate n-gram.

    Candidates from a single-slice host already have their full counts.
    """
    nominees = nominees.drop_columns("slice")
    if not len(own):
        return nominees[:0]
    if own["slices"][0].as_py() == 1:
        return nominees
    ngrams = np.sort(nominees["run"].to_numpy())
    return _build_host_counts(
        own, ngrams, PageStream(own, run_tokens).count_pages(ngrams)
    )


def _extract_slice_text(
    min_share: float, run_tokens: int, own: pa.Table, totals: pa.Table
) -> pa.Table:
    texts = []
    if len(own):
        host_pages = own["host_pages"][0].as_py() or len(own)
        totals = totals.sort_by("run")
        ngrams = totals["run"].to_numpy()
        page_counts = totals["pages"].to_numpy()
        is_frequent = page_counts >= min_share * host_pages
        texts = PageStream(own, run_tokens).main_texts(
            ngrams[is_frequent], page_counts[is_frequent], host_pages
        )
    return own.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.binary())
    )
