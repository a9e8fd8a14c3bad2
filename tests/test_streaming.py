import os
import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import row_multiset, count_records_read, rows, to_arrow
from tillbook.operators.scd import END
from tillbook.schemas import SCHEMAS
from tillbook.sources.commits import CommitFolder
from tillbook.sources.landing import FileLoader
from tillbook.sources.scratch import scratch_folder
from tillbook.streaming.files import LandingStream
from tillbook.streaming.job import DEFAULT_STREAMING_CONF
from tillbook.streaming.marts import EnrichedFacts, StoreDimUpdates, StoreWeekTotals
from tillbook.streaming.monitors import FeedHealth, StoreSilences
from tillbook.streaming.sales import SalesIngest, SalesUpsert
from tillbook.streaming.versions import SalesVersions, StoreVersions


def write_messages(input_dir: Path, feed: str, messages) -> None:
    (input_dir / feed).mkdir(parents=True, exist_ok=True)
    pq.write_table(messages, input_dir / "arriving")
    (input_dir / "arriving").rename(input_dir / feed / f"{uuid4().hex}.parquet")


def make_sales_message(message_id: int, day: int, amount="1.00", store=1) -> tuple:
    timestamp = f"2023-01-{day:02d} 00:00:00"
    return message_id, store, 1, "2023-01-06", amount, False, timestamp, timestamp


@pytest.fixture
def send(spark, tmp_path, empty_dir, out):
    """Return a function that writes sales messages and processes them with a new job instance."""

    def run_job(job_type, *messages):
        write_messages(
            tmp_path, "sales_feed", to_arrow(messages, SCHEMAS["sales_feed"])
        )
        job = job_type.from_folders(spark, str(tmp_path), empty_dir, out)
        job.catch_up()
        return job

    return run_job


@contextmanager
def dying_after_a_write():
    """Fail a micro-batch after a table commit, but before Spark checkpoints it as complete."""
    original_finish = CommitFolder.finish

    def finish_then_fail(commit_folder, commit):
        original_finish(commit_folder, commit)
        raise OSError("made to fail")

    with patch.object(CommitFolder, "finish", finish_then_fail):
        with pytest.raises(StreamingQueryException, match="made to fail"):
            yield


@pytest.mark.parametrize("job_type", [SalesIngest, SalesUpsert])
def test_messages_with_null_keys_are_quarantined(spark, send, job_type):
    job = send(job_type, make_sales_message(1, 7), make_sales_message(2, 7, store=None))
    assert rows(job.read(), "message_id") == row_multiset((1,))
    assert rows(job.quarantine.read(), "message_id", "reason") == row_multiset(
        (2, "null_key")
    )
    assert all(spark.conf.get(key, None) is None for key in DEFAULT_STREAMING_CONF)


def test_micro_batch_writes_only_affected_keys(spark, send, out):
    send(
        SalesUpsert, *(make_sales_message(store, 7, store=store) for store in range(50))
    )
    send(SalesUpsert, make_sales_message(99, 8, "2.00", store=3))
    latest_commit_path = CommitFolder(spark, f"{out}/current_sales").latest_path()
    assert rows(
        spark.read.parquet(latest_commit_path), "store", "weekly_sales"
    ) == row_multiset((3, "2.00"))


@pytest.mark.parametrize("job_type", [SalesVersions, StoreWeekTotals, StoreSilences])
def test_small_batch_avoids_full_scan_and_cleans_up_scratch_dirs(spark, send, job_type):
    num_stores = 20_000
    send(
        job_type,
        *(make_sales_message(store, 7, store=store) for store in range(num_stores)),
    )
    scratch_root = Path(scratch_folder(spark, "test")).parent
    existing_dirs = set(scratch_root.glob("tillbook-step-*"))
    message = make_sales_message(num_stores, 8, "2.00", store=3)
    assert count_records_read(spark, lambda: send(job_type, message)) < num_stores / 4
    assert set(scratch_root.glob("tillbook-step-*")) == existing_dirs


def test_running_job_applies_correction(spark, tmp_path, empty_dir, out):
    (tmp_path / "sales_feed").mkdir()
    job = StoreWeekTotals.from_folders(spark, str(tmp_path), empty_dir, out)
    (query,) = job.start(every="100 milliseconds")
    try:
        for day, amount in ((7, "1.00"), (8, "5.00")):
            messages = to_arrow(
                [make_sales_message(day, day, amount)], SCHEMAS["sales_feed"]
            )
            write_messages(tmp_path, "sales_feed", messages)
            # Wait twice: the first call may return based on a listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.read(), "departments", "weekly_sales") == row_multiset(
                (1, amount)
            )
    finally:
        query.stop()


def test_late_message_turns_duplicate_into_new_version(send):
    job = send(SalesVersions, make_sales_message(1, 7), make_sales_message(3, 9))
    assert rows(job.read(), "message_id") == row_multiset((1,))
    job = send(SalesVersions, make_sales_message(2, 8, amount=None))
    assert rows(job.read(), "message_id", "weekly_sales", END) == row_multiset(
        (1, "1.00", "2023-01-08 00:00:00"),
        (2, None, "2023-01-09 00:00:00"),
        (3, "1.00", "9999-12-31 00:00:00"),
    )


def test_late_message_retracts_inactivity_alert(send):
    job = send(StoreSilences, make_sales_message(1, 1), make_sales_message(2, 17))
    assert rows(job.read()) == row_multiset(
        (1, "2023-01-01 00:00:00", "2023-01-17 00:00:00")
    )
    assert send(StoreSilences, make_sales_message(3, 9)).read().isEmpty()
    job = send(StoreSilences, make_sales_message(4, 26, store=None))
    assert rows(job.read()) == row_multiset((1, "2023-01-17 00:00:00", None))


def test_landing_files_are_ingested_exactly_once_regardless_of_age_or_loader(
    spark, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_sales_file(store: int) -> Path:
        path = landing_dir / f"sales_{store}.csv"
        path.write_text(
            f"store,dept,date,weekly_sales,isholiday\n{store},1,2023-01-06,5,TRUE\n"
        )
        return path

    write_sales_file(1)
    FileLoader(spark, str(landing_dir), out, "sales").load_pending()
    write_sales_file(2)
    with dying_after_a_write():
        LandingStream(spark, str(landing_dir), out).catch_up()
    os.utime(write_sales_file(3), (86400, 86400))
    job = LandingStream(spark, str(landing_dir), out)
    job.catch_up()
    assert rows(job.loader.rows.read(), "store") == row_multiset((1,), (2,), (3,))
    assert rows(job.read()) == row_multiset(("2023-01-06", 2, 2, "10.00"))
