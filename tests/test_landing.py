"""All CSV lines in this module, including the malformed ones, are synthetic test data."""

import gzip
from unittest.mock import patch

import pytest

from tests.support import row_multiset, create_df, count_records_read, rows, settings
from tillbook.schemas import RAW_SALES, RAW_STORES
from tillbook.sources import landing as landing_module
from tillbook.sources.csv_format import parse_lines
from tillbook.sources.landing import FileLoader, load_landing
from tillbook.sources.queries import landing_rejects, load_landing_restart

HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"


def sale(store: int) -> str:
    return f"{store},1,2023-01-06,10.50,FALSE"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def test_parse_lines_classifies_each_defect(spark):
    expected = {
        '"007","-2","2024-02-29","-0.5","tRuE"': None,
        ',NA,"","NA",': None,
        "9223372036854775807,1,0001-01-01,9999999999999999.99,false": None,
        "": "empty_line",
        HEADER: "repeated_header",
        "1,1,2023-01-06,10": "wrong_field_count",
        "1,1,2023-01-06,10,TRUE,": "wrong_field_count",
        '1,1,2023-01-06,"10,TRUE': "stray_quote",
        '1,1",2023-01-06,10,TRUE': "stray_quote",
        " 1,1,2023-01-06,10,TRUE": "bad_store",
        "9223372036854775808,1,2023-01-06,10,TRUE": "bad_store",
        "1,1.0,2023-01-06,10,TRUE": "bad_dept",
        "1,1,2023-02-29,10,TRUE": "bad_date",
        "1,1,2023-1-6,10,TRUE": "bad_date",
        "1,1,2023-01-06,10.005,TRUE": "bad_weekly_sales",
        '1,1,2023-01-06,"1,204.50",TRUE': "bad_weekly_sales",
        "1,1,2023-01-06,10000000000000000,TRUE": "bad_weekly_sales",
        "1,1,2023-01-06,10,yes": "bad_isholiday",
    }
    lines_df = create_df(spark, "line string", *([line] for line in expected))
    assert rows(
        parse_lines(lines_df, "line", RAW_SALES), "line", "defect"
    ) == row_multiset(*expected.items())


def test_parse_lines_unquotes_strings_and_preserves_content(spark):
    long_text = 'ä, "b" ' * 20_000
    escaped_text = long_text.replace('"', '""')
    lines_df = create_df(
        spark,
        "line string",
        ["1, a\\ ,5"],
        [f'2,"{escaped_text}",5'],
        ['3,"",5'],
        ["4,#,5"],
    )
    assert rows(
        parse_lines(lines_df, "line", RAW_STORES), "store", "type", "defect"
    ) == row_multiset(
        (1, " a\\ ", None), (2, long_text, None), (3, None, None), (4, "#", None)
    )


def test_every_line_is_loaded_or_quarantined(spark, landing, out):
    (landing / "sales_a.csv").write_text(
        "\n".join([HEADER, sale(1), sale(1), "x", "x", HEADER])
    )
    (landing / "sales_b.csv").write_text("\n".join(["Dept,Store", HEADER, sale(2)]))
    (landing / "readme.txt").write_text("not a delivery")
    assert rows(load_landing(spark, str(landing), out)) == row_multiset(
        ("sales_a.csv", "sales", "loaded", 5, 2, 3),
        ("sales_b.csv", "sales", "refused", 2, 0, 2),
    )
    assert rows(
        FileLoader(spark, str(landing), out, "sales").quarantine.read()
    ) == row_multiset(
        ("sales_a.csv", "wrong_field_count", "x", 2),
        ("sales_a.csv", "repeated_header", None, 1),
        *(
            ("sales_b.csv", "wrong_header", line, 1)
            for line in ("Dept,Store", HEADER, sale(2))
        ),
    )


def test_loads_windows_gzip_and_multipart_files(spark, landing, out):
    (landing / "sales_windows.csv").write_bytes(
        f"{HEADER}\r\n{sale(1)}\r\n".encode("utf-8-sig")
    )
    (landing / "sales_packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{sale(2)}".encode())
    )
    parts_dir = landing / "sales_parts.csv"
    parts_dir.mkdir()
    (parts_dir / "part-0").write_text(f"{HEADER}\n{sale(3)}\n")
    (parts_dir / "part-1").write_text(f"{sale(4)}\n")
    loader = FileLoader(spark, str(landing), out, "sales")
    assert loader.load_pending() == 3
    assert rows(loader.rows.read(), "store") == row_multiset((1,), (2,), (3,), (4,))
    assert loader.quarantine.read().isEmpty()


def test_header_validation_uses_first_line_of_multi_partition_file(spark, landing, out):
    (landing / "sales_good.csv").write_text("\n".join([HEADER, *map(sale, range(500))]))
    (landing / "sales_bad.csv").write_text("\n".join([sale(0), *[HEADER] * 500]))
    loader = FileLoader(spark, str(landing), out, "sales")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loader.load_pending()
    assert rows(
        loader.ledger.read(), "file_name", "status", "data_lines", "rows_loaded"
    ) == row_multiset(
        ("sales_good.csv", "loaded", 500, 500), ("sales_bad.csv", "refused", 500, 0)
    )


def test_retry_after_failed_ledger_write_creates_no_duplicates(spark, landing, out):
    (landing / "sales_b.csv").write_text(f"{HEADER}\n{sale(2)}")
    failing_loader = FileLoader(spark, str(landing), out, "sales")
    with patch.object(
        failing_loader.ledger, "append", side_effect=OSError
    ), pytest.raises(OSError):
        failing_loader.load_pending()

    # The retried batch now contains a different file from the failed attempt.
    (landing / "sales_a.csv").write_text(f"{HEADER}\n{sale(1)}")
    restarted_loader = FileLoader(spark, str(landing), out, "sales")
    with patch.object(landing_module, "FILES_PER_BATCH", 1):
        assert restarted_loader.load_pending() == 2
    assert restarted_loader.load_pending() == 0
    assert rows(restarted_loader.rows.read(), "store") == row_multiset((1,), (2,))


def test_reject_counts_reconcile_with_ledger(spark, odd_dir):
    ledger_rows = load_landing_restart(spark, odd_dir).collect()
    # A rejected file's first line is also quarantined, although it does not count as a data line.
    expected = {
        row.file_name: row.rows_rejected + (row.status == "refused")
        for row in ledger_rows
    }
    reject_counts_df = landing_rejects(spark, odd_dir).groupBy("file_name").sum("lines")
    assert dict(reject_counts_df.collect()) == {
        name: count for name, count in expected.items() if count
    }


def test_each_landing_file_is_read_once(spark, landing, out):
    (landing / "sales_a.csv").write_text("\n".join([HEADER, *map(sale, range(5000))]))
    records_read = count_records_read(
        spark, FileLoader(spark, str(landing), out, "sales").load_pending
    )
    # Expect one scan of the input lines, plus one scan of the written rows for the ledger.
    assert 10_000 <= records_read < 10_100
