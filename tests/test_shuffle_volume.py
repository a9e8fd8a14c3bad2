"""Test that operations do not shuffle rows they cannot affect."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    count_shuffle_bytes,
    create_df,
    rows,
    count_shuffle_rows,
    settings,
)
from tillbook.operators.joins import split_by_key_bitmap
from tillbook.operators.screening import (
    accepted,
    get_rejected_rows,
    validate_keys,
    write_key_validation,
)
from tillbook.plans.star import Mart, date_dim
from tillbook.sizing import sized_for
from tillbook.sources.tables import Table

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_read_after_upsert_shuffles_only_candidate_rows(spark, out):
    table = Table(spark, out, ["k"], part=F.col("k") % 3)
    table.replace(spark.range(6000).selectExpr("nullif(int(id), 0) AS k", "'old' AS v"))
    updates_df = create_df(
        spark, "k int, v string", (None, "new"), (1, "new"), (6001, "new")
    )
    table.upsert(updates_df, delete_keys=create_df(spark, "k int", [2]))

    def assert_merged_rows() -> None:
        assert rows(table.read(), "v") == {("old",): 5997, ("new",): 3}

    with settings(spark, NO_BROADCAST_SETTINGS):
        assert count_shuffle_rows(spark, assert_merged_rows) < 100


def test_split_by_key_bitmap_matches_nulls_and_narrower_types(spark):
    df = create_df(spark, "k bigint", [None], [-1], [-1], [2])
    unmatched_df, candidates_df = split_by_key_bitmap(
        df, create_df(spark, "k int", [None], [-1], [-1]), ["k"]
    )
    assert (rows(unmatched_df), rows(candidates_df)) == (
        row_multiset((2,)),
        row_multiset((None,), (-1,), (-1,)),
    )


def test_sized_for_enables_shuffle_cleanup_and_restores_config(spark):
    original_conf = spark.conf.getAll
    large_df = spark.range(10**8)
    with pytest.raises(OSError), sized_for(large_df):
        with sized_for(spark.range(1)):
            pass
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 100
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        raise OSError
    assert spark.conf.getAll == original_conf


def make_wide_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id AS k", "sha2(string(id), 512) AS v")


def test_key_validation_on_large_table_shuffles_values_only_for_duplicate_keys(spark):
    clean_df = make_wide_df(spark, 4000)
    invalid_df = create_df(spark, "k bigint, v string", (5, "other"), (None, "keyless"))
    raw_df = clean_df.union(make_wide_df(spark, 3)).union(invalid_df)
    expected = rows(clean_df.filter("k != 5"))

    def assert_accepted_rows() -> None:
        assert rows(accepted(validate_keys(raw_df, ["k"]))) == expected

    with settings(spark, NO_BROADCAST_SETTINGS):
        assert count_shuffle_bytes(spark, assert_accepted_rows) < 4000 * 40


def test_get_rejected_rows_shuffles_only_candidate_rows(spark, out):
    invalid_df = create_df(
        spark, "k bigint, v string", (5, "other"), (5, "other"), (None, "keyless")
    )
    raw_df = make_wide_df(spark, 4000).union(make_wide_df(spark, 3)).union(invalid_df)
    validation_df = write_key_validation(validate_keys(raw_df, ["k"]), out)

    def assert_rejected_rows() -> None:
        rejected_rows = rows(
            get_rejected_rows(raw_df, ["k"], validation_df), "k", "reason"
        )
        assert rejected_rows == {(5, "conflicting_rows"): 3, (None, "null_key"): 1}

    with settings(spark, NO_BROADCAST_SETTINGS):
        assert count_shuffle_rows(spark, assert_rejected_rows) < 100
