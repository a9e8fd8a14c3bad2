from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import (
    row_multiset,
    create_df,
    collect_rows,
    physical_plan,
    rows,
    settings,
)
from tillbook.functions import labels
from tillbook.functions.dates import calendar_columns, date_id
from tillbook.functions.values import parse_holiday_flag, normalize_code
from tillbook.plans.staging import stage_table
from tillbook.plans.star import MART_TABLES
from tillbook.reports import finishing, queries, totals
from tillbook.reports.publish import (
    export_reports,
    read_release,
    read_report,
    report_suite,
)
from tillbook.reports.standard import REPORTS
from tillbook.sources.tables import write_table

_ = None
WITHOUT_MARKDOWNS = [(*row[:4], _, _, _, _, _, *row[9:]) for row in golden.FEATURES]
WITHOUT_CPI = [(*row[:9], _, *row[10:]) for row in golden.FEATURES]

EXPECTED_REPORT_ROWS = {
    queries.sales_by_store_holiday: [
        (1, "N", "Other weeks", 25200.5),
        (1, "Y", "Holiday weeks", 90),
        (2, "N", "Other weeks", 190),
        (2, "Y", "Holiday weeks", 50),
    ],
    queries.sales_by_temperature_year: [
        (2010, -10, 90),
        (2010, 0, 50),
        (2012, 60, 25200.5),
        (2012, 110, 190),
    ],
    queries.sales_by_temperature_band: [
        (2010, 0, "Below 10°F", 140),
        (2012, 60, "60–69°F", 25200.5),
        (2012, 100, "100°F+", 190),
    ],
    queries.sales_by_store_size: [(2, "B", 90000, 240), (1, "A", 150000, 25290.5)],
    queries.sales_by_type_month: [
        ("A", 10, "Oct", 25200.5, False),
        ("A", 12, "Dec", 90, True),
        ("B", 10, "Oct", 190, False),
        ("B", 12, "Dec", 50, True),
    ],
    queries.markdowns_by_year_store: [
        (2010, 1, _, _, _, _, _),
        (2010, 2, _, _, _, _, _),
        (2012, 1, 500, _, 10, 20, 30),
        (2012, 2, 250, _, _, 5, _),
    ],
    queries.sales_by_store_type: [
        ("A", 1, "Store 1", 25290.5, 1),
        ("B", 2, "Store 2", 240, 1),
    ],
    queries.fuel_price_by_year: [
        (2010, 3.05, 3.0, 3.1, "$3.05"),
        (2012, 3.6, 3.5, 3.7, "$3.60"),
    ],
    queries.sales_by_date: [("2010-12-31", 140), ("2012-10-26", 25390.5)],
    queries.sales_by_cpi: [
        ("211.4000000", 140),
        ("223.0000000", 190),
        ("223.4000000", 25200.5),
    ],
    queries.sales_by_department: [
        (1, 25150.5, "Top 5 departments", "$25K"),
        (2, 190, "Top 5 departments", "$190"),
        (3, 190, "Top 5 departments", "$190"),
    ],
}


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("golden")
    mart = golden.mart(spark)
    for name in MART_TABLES:
        write_table(getattr(mart, name), f"{data_dir}/mart_{name}")
    return str(data_dir)


def evaluate(spark, data_type, expression, inputs) -> dict:
    input_df = create_df(spark, "given string", *([value] for value in inputs))
    typed_df = input_df.withColumn("x", F.col("given").cast(data_type))
    return dict(typed_df.select("given", expression).collect())


@pytest.mark.parametrize("report", EXPECTED_REPORT_ROWS)
def test_reports_match_hand_calculated_values(spark, golden_dir, report):
    assert collect_rows(report(spark, golden_dir)) == EXPECTED_REPORT_ROWS[report]


def test_markdowns_count_once_per_store_week_and_preserve_nulls(spark, golden_dir):
    series = rows(queries.markdown_series(spark, golden_dir))
    assert len(series) == 3 * 2 * 5
    assert ("All stores", 2012, "MarkDown1", 750, "$750") in series
    assert ("Store 1", 2010, "MarkDown1", None, "") in series
    assert rows(queries.markdown_coverage(spark, golden_dir)) == row_multiset(
        (2010, 2, 0, None, "Not recorded"), (2012, 2, 2, "2012-10-26", "Recorded")
    )


def test_store_type_without_sales_has_null_share(spark, golden_dir):
    shares_df = queries.store_type_share(spark, golden_dir).select(
        "store_type", "share"
    )
    assert dict(shares_df.collect()) == {
        "A": 25290.5 / 25530.5,
        "B": 240 / 25530.5,
        "C": None,
    }


def test_top_departments_breaks_ties_by_lowest_id(spark):
    report_df = totals.sales_by_department(golden.mart(spark).fact_current())
    assert rows(
        finishing.top_departments(report_df, 2), "dept_id", "dept_group"
    ) == row_multiset(
        (1, "Top 2 departments"), (2, "Top 2 departments"), (3, "Other departments")
    )


def test_money_labels_round_half_to_even(spark):
    expected = {
        None: "",
        "0.50": "$0",
        "-1.50": "$-2",
        "999.50": "$1,000",
        "1000": "$1K",
        "2500": "$2K",
        "2500.01": "$3K",
        "3500": "$4K",
        "999600": "$1000K",
        "-1234567": "$-1M",
        "2500000.01": "$3M",
        "1005000000": "$1.00B",
        "1005000000.01": "$1.01B",
        "1234567000000000": "$1234567.00B",
    }
    assert (
        evaluate(spark, "decimal(38,2)", labels.money_label(F.col("x")), expected)
        == expected
    )


def test_parse_holiday_flag_handles_spelling_variants(spark):
    expected = dict.fromkeys(["Y", " true", "t\t", "\xa01\n"], True)
    expected |= dict.fromkeys(["N", "yes", "", "1 1", None], False)
    assert evaluate(spark, "string", parse_holiday_flag("x"), expected) == expected


def test_normalize_code_is_locale_independent(spark):
    expected = {
        " a ": "A",
        "b\t": "B\t",
        "  ": "",
        "mini straße": "MINI STRASSE",
        None: None,
    }
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert evaluate(spark, "string", normalize_code("x"), expected) == expected
    finally:
        locale.setDefault(original_locale)


def test_staging_is_idempotent(spark):
    stores_df = golden.extract(spark).stores
    assert stage_table(stores_df).schema == stores_df.schema
    assert rows(stage_table(stores_df)) == rows(stores_df)


def test_calendar_columns_use_calendar_year_and_iso_week(spark):
    date_df = create_df(spark, "d date", ["2021-01-01"])
    assert rows(date_df.select(date_id("d"), *calendar_columns("d"))) == row_multiset(
        (20210101, 2021, 1, 53)
    )


def test_report_pushes_down_current_version_filter_and_prunes_columns(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(queries.sales_by_cpi(spark, small_dir))
    assert "EqualTo(vrsn_end_date,9999-12-31T00:00)" in plan
    assert "markdown1" not in plan and "max(store_type" not in plan


def test_blank_report_blocks_entire_release(spark, out):
    mart_without_markdowns = golden.mart(spark, features=WITHOUT_MARKDOWNS)
    assert rows(export_reports(mart_without_markdowns, out), "published") == {
        (False,): 10
    }
    assert not Path(out).exists()

    assert rows(export_reports(golden.mart(spark), out), "published") == {(True,): 10}
    for report in REPORTS:
        expected = EXPECTED_REPORT_ROWS[getattr(queries, report.name)]
        assert rows(read_report(spark, out, report.name)) == row_multiset(*expected)


def test_release_includes_presentation_datasets(spark, small_dir, out):
    manifest_df = queries.publish_finished_reports(spark, small_dir, out)
    dataset_names = [row.dataset for row in manifest_df.collect()]
    assert len(dataset_names) == 5
    for name, published_df in read_release(
        spark, out, *dataset_names, "sales_by_date"
    ).items():
        assert rows(published_df) == rows(getattr(queries, name)(spark, small_dir))


def test_report_suite_flags_empty_report(spark, out):
    results_df = report_suite(golden.mart(spark, features=WITHOUT_CPI)).run(out)
    assert rows(results_df.filter("NOT passed"), "model", "test") == row_multiset(
        ("sales_by_cpi", "not_empty"), ("sales_by_cpi", "has_numbers")
    )


def test_reports_preserve_sales_totals_on_edge_case_data(spark, odd_dir):
    assert rows(queries.report_test_suite(spark, odd_dir), "passed") == {(True,): 26}
