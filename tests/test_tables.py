from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, physical_plan, rows, write_tables
from tillbook.errors import SchemaDriftError
from tillbook.sources.commits import CommitFolder
from tillbook.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from tillbook.sources.tables import Table, scan_source, read_matching_rows, write_table


def pairs(spark, *records):
    return create_df(spark, "k int, v string", *records)


def test_table_can_be_replaced_by_query_on_itself(spark, out):
    table = Table(spark, out)
    table.replace(pairs(spark, (1, "a")))
    table.replace(table.read().withColumn("v", F.upper("v")))
    assert rows(Table(spark, out).read()) == row_multiset((1, "A"))


def test_uncommitted_and_failed_writes_are_invisible_to_readers(spark, out):
    table = Table(spark, out)
    table.replace(pairs(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).select(F.raise_error(F.lit("lost")).cast("int").alias("k"))
        )
    draft = table.draft(pairs(spark, (1, "new")))
    assert rows(table.read()) == row_multiset((1, "old"))
    draft.publish()
    assert rows(table.read()) == row_multiset((1, "new"))


def test_append_with_same_commit_number_overwrites_previous_attempt(spark, out):
    table = Table(spark, out)
    table.append(pairs(spark, (1, "a")), 0)
    table.append(pairs(spark, (2, "first try")), 1)
    table.append(pairs(spark, (2, "second try")), 1)
    assert rows(table.read()) == row_multiset((1, "a"), (2, "second try"))


def test_append_rejects_stale_commit_number(spark, out):
    table = Table(spark, out)
    table.replace(pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="past write 0"):
        table.append(pairs(spark, (9, "lost")), 0)
    table.append(pairs(spark, (2, "b")), 1)
    table.append(pairs(spark, (3, "c")), 2)
    with pytest.raises(ValueError, match="past write 1"):
        table.append(pairs(spark, (9, "lost")), 1)
    assert rows(table.read(), "k") == row_multiset((1,), (2,), (3,))


@pytest.mark.parametrize("max_writes", [2, 3, 32])
def test_upsert_replaces_all_rows_for_key(spark, out, max_writes):
    table = Table(spark, out, ["k"], max_writes=max_writes)
    table.replace(pairs(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(pairs(spark, (2, "x"), (2, "y"), (None, "e"), (4, "f")))
    table.upsert(pairs(spark, (4, "g")), delete_keys=pairs(spark, (1, None), (3, None)))
    table.upsert(pairs(spark, (3, "back")))
    expected = row_multiset((2, "x"), (2, "y"), (3, "back"), (4, "g"), (None, "e"))
    assert rows(Table(spark, out, ["k"]).read()) == expected


def test_small_upserts_do_not_rewrite_large_table(spark, out):
    table = Table(spark, out, ["k"], max_writes=3)
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS k", "sha1(string(id)) AS v")
    )
    (base_commit,) = CommitFolder(spark, out).live()
    for step in range(1, 6):
        table.upsert(
            pairs(spark, (0, f"step {step}")), delete_keys=pairs(spark, (step, None))
        )
    live_commits = CommitFolder(spark, out).live()
    assert live_commits[0] == base_commit and len(live_commits) <= 3
    assert rows(table.read(F.col("k") <= 5)) == row_multiset((0, "step 5"))
    assert table.read().count() == 20_000 - 5


def test_compaction_keeps_rows_exactly_once_with_replayed_appends(spark, out):
    for number in (0, 1, 2, 3, 3, 4, 5, 5, 6):
        Table(spark, out, max_writes=3).append(pairs(spark, (number, "x")), number)
    assert len(CommitFolder(spark, out).live()) <= 3
    assert rows(Table(spark, out).read(), "k") == row_multiset(
        *((number,) for number in range(7))
    )


def test_key_filter_is_pushed_down_to_every_scan(spark, out):
    table = Table(spark, out, ["k"])
    table.replace(pairs(spark, (1, "a"), (2, "b")))
    table.upsert(pairs(spark, (1, "c"), (2, "d")))
    filtered_df = table.read(F.col("k") == 2)
    scans = [
        line for line in physical_plan(filtered_df).splitlines() if "FileScan" in line
    ]
    assert scans and all("EqualTo(k,2)" in scan for scan in scans)
    assert rows(filtered_df) == row_multiset((2, "d"))


def test_obsolete_paths_lists_only_replaced_and_abandoned_writes(spark, out):
    table = Table(spark, out)
    table.replace(pairs(spark, (1, "replaced")))
    table.draft(pairs(spark, (1, "abandoned")))
    table.replace(pairs(spark, (1, "live")))
    table.draft(pairs(spark, (1, "under way")))
    obsolete = CommitFolder(spark, out).obsolete_paths()
    assert rows(spark.read.parquet(*obsolete), "v") == row_multiset(
        ("replaced",), ("abandoned",)
    )


def test_internal_columns_are_hidden_from_readers(spark, out):
    written_df = write_table(pairs(spark, (1, "a")).withColumn("_note", F.lit(7)), out)
    assert written_df.columns == ["k", "v", "_note"]
    assert Table(spark, out).read().columns == ["k", "v"]


def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path):
    path = str(tmp_path / "sales[1] {new}")
    write_table(pairs(spark, (1, "a")), path)
    assert rows(Table(spark, path).read()) == row_multiset((1, "a"))


def test_committed_table_takes_precedence_over_plain_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_stores=[(1, "A", 10)])
    assert rows(scan_source(spark, data_dir, "raw_stores")) == row_multiset(
        (1, "A", 10)
    )
    write_table(create_df(spark, "raw_stores", (2, "B", 20)), f"{data_dir}/raw_stores")
    assert rows(scan_source(spark, data_dir, "raw_stores")) == row_multiset(
        (2, "B", 20)
    )


@pytest.mark.parametrize(
    ("stored", "message"),
    [
        ("store bigint, type string", "size is missing but should be int"),
        ("store bigint, type string, size bigint", "size is bigint but should be int"),
        (
            "store bigint, type string, size int, city string",
            "city is string but should be absent",
        ),
    ],
)
def test_schema_drift_error_describes_mismatch(spark, tmp_path, stored, message):
    create_df(spark, stored).write.parquet(str(tmp_path / "raw_stores.parquet"))
    with pytest.raises(SchemaDriftError, match=message):
        scan_source(spark, str(tmp_path), "raw_stores", verify=True)


def test_schema_validation_ignores_column_order(spark, tmp_path):
    reordered_df = create_df(spark, "size int, type string, store bigint", (10, "A", 1))
    reordered_df.write.parquet(str(tmp_path / "raw_stores.parquet"))
    assert rows(
        scan_source(spark, str(tmp_path), "raw_stores", verify=True)
    ) == row_multiset((1, "A", 10))


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or Path(scratch_folder(spark, "x")).parent
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(shared_dir) in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_key_lookup_prunes_partitions(spark, out):
    table = Table(spark, out, ["k"], part=F.col("k") % 3)
    assert table.upsert(pairs(spark)).isEmpty()
    table.replace(pairs(spark, *((k, "old") for k in range(6))))
    table.upsert(pairs(spark, (1, "new")), delete_keys=pairs(spark, (4, None)))
    assert rows(table.read().filter("k != 1"), "v") == {("old",): 4}
    assert rows(table.read(before=2), "v") == {("old",): 6}

    matched_df = read_matching_rows(table, pairs(spark, (1, None), (4, None)), ["k"])
    assert rows(matched_df) == row_multiset((1, "new"))
    assert all("/part=1/" in path for path in matched_df.inputFiles())
    assert read_matching_rows(table, pairs(spark), ["k"]).isEmpty()
