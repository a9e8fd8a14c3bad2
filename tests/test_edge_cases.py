"""Tests for ties, nulls, window boundaries and zero sums, with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from tests.golden import FEATURES, SALES, STORES
from tests.support import row_multiset, collect_rows, rows, write_tables
from tillbook.analytics import queries as analytics
from tillbook.history import queries as history
from tillbook.models import queries as models
from tillbook.quality import queries as quality
from tillbook.schemas import FACT_VALUES

OPEN_END_DATE = "9999-12-31 00:00:00"
JANUARY, MARCH, JUNE, SEPTEMBER = (
    f"2022-0{month}-01 00:00:00" for month in (1, 3, 6, 9)
)


def day(number: int) -> str:
    """Return the ISO date `number` days after Friday, 1 January 2021."""
    return str(date(2021, 1, 1) + timedelta(days=number))


def make_fact_row(
    store, dept, day_offset, sales, start=JANUARY, end=OPEN_END_DATE, **values
) -> tuple:
    values["store_weekly_sales"] = sales
    key = store, dept, day(day_offset).replace("-", "")
    return *key, *map(values.get, FACT_VALUES), start, start, start, end


@pytest.fixture
def mart(tmp_path):
    """Return a function that writes fact rows, their dimension tables and any raw tables."""

    def write_mart(*facts, holidays=(), store_types=None, **raw_tables) -> str:
        audit_timestamps = (JANUARY, JANUARY)
        holiday_dates = set(map(day, holidays))
        dates = {key: f"{key[:4]}-{key[4:6]}-{key[6:]}" for _, _, key, *_ in facts}
        return write_tables(
            tmp_path,
            mart_fact_history=facts,
            mart_date_dim=[
                (k, d, "Y" if d in holiday_dates else "N", *audit_timestamps)
                for k, d in dates.items()
            ],
            mart_store_dim=[
                (*pair, (store_types or {}).get(pair[0], "A"), 1, *audit_timestamps)
                for pair in {row[:2] for row in facts}
            ],
            **raw_tables,
        )

    return write_mart


def test_holiday_lift_is_null_when_baselines_sum_to_zero(spark, mart):
    tenths = [
        make_fact_row(store, 1, 0, sales)
        for store, sales in enumerate(["0.10", "0.20", "-0.30"])
    ]
    # Three baselines of 1/3 cent each, offset by a -1 cent baseline added below.
    thirds = [
        make_fact_row(s, 2, 7 * w, "0.01" if w == 0 else 0)
        for s in range(3)
        for w in range(3)
    ]
    # The baseline window includes the week 28 days after the holiday, but not 35 days after.
    boundary_rows = [
        make_fact_row(0, 3, 56, 4),
        make_fact_row(0, 3, 63, 1000),
        make_fact_row(1, 3, 63, 1000),
    ]
    non_holiday_rows = [
        *tenths,
        *thirds,
        make_fact_row(3, 2, 0, "-0.01"),
        *boundary_rows,
    ]
    holiday_rows = [
        make_fact_row(*pair, 28, 10) for pair in {row[:2] for row in non_holiday_rows}
    ]
    result_df = analytics.holiday_lift(
        spark, mart(*non_holiday_rows, *holiday_rows, holidays=[28])
    )
    assert rows(result_df.drop("store_date")) == row_multiset(
        (1, 3, "30.00", 0.0, None),
        (2, 4, "40.00", 0.0, None),
        (3, 1, "10.00", 4.0, 2.5),
    )


def test_rolling_windows_use_date_ranges(spark, mart):
    amounts = {-7: 1, 0: 2, 20: None, 21: 4, 27: 8, 83: -16, 84: 32}
    data_dir = mart(
        *(make_fact_row(1, 1, days, sales) for days, sales in amounts.items())
    )
    result_df = analytics.rolling_department_sales(spark, data_dir)
    columns = "prior_week_sales", "avg_4_weeks", "sum_13_weeks", "year_to_date"
    assert collect_rows(result_df.orderBy("store_date"), *columns) == [
        (None, 1.0, "1.00", "1.00"),
        ("1.00", 1.5, "3.00", "2.00"),
        (None, 3.0, "7.00", "6.00"),
        (None, 14 / 3, "15.00", "14.00"),
        (None, -16.0, "-1.00", "-2.00"),
        (None, 8.0, "30.00", "30.00"),
    ]


def test_growth_compares_weeks_exactly_364_days_apart(spark, mart):
    weeks = [
        (1, 0, 10),
        (1, 364, 15),
        (2, 0, -4),
        (2, 364, 1),
        (3, 0, 7),
        (3, 363, 9),
        (4, 364, 2),
    ]
    data_dir = mart(
        *(make_fact_row(store, 1, days, sales) for store, days, sales in weeks)
    )
    assert rows(analytics.comparable_store_growth(spark, data_dir)) == row_multiset(
        (1, 2021, 1, "15.00", "10.00", 1.5), (2, 2021, 1, "1.00", "-4.00", None)
    )
    assert rows(analytics.chain_growth_bridge(spark, data_dir)) == row_multiset(
        (day(364), 2, "13.00", "10.00", "2.00", "7.00", "18.00")
    )


def test_top_departments_break_ties_by_id_and_returns_are_reported_separately(
    spark, mart
):
    data_dir = mart(
        *(make_fact_row(1, d, 0, 5) for d in range(1, 9)),
        make_fact_row(2, 1, 0, 4),
        make_fact_row(2, 9, 0, -4),
    )
    top_df = analytics.top_departments_per_store(spark, data_dir)
    assert rows(top_df, "store_id", "dept_rank", "dept_id", "share") == row_multiset(
        *((1, n, n, 0.125) for n in range(1, 6)), (2, 1, 1, None), (2, 2, 9, None)
    )
    assert rows(
        analytics.returns_by_department(spark, data_dir).filter("dept_id IN (1, 9)")
    ) == row_multiset(
        (1, 2021, 2, 0, "9.00", "0.00", 0.0), (9, 2021, 1, 1, "0.00", "4.00", None)
    )


def test_abc_classes_at_exact_cumulative_share_thresholds(spark, mart):
    totals = {1: 5, 2: 40, 3: 40, 4: 15, 5: 0, 6: -50}
    result_df = analytics.pair_abc_classes(
        spark, mart(*(make_fact_row(1, d, 0, s) for d, s in totals.items()))
    )
    assert rows(
        result_df, "dept_id", "sales_rank", "cumulative_share", "abc_class"
    ) == row_multiset(
        (2, 1, 0.4, "A"), (3, 2, 0.8, "A"), (4, 3, 0.95, "B"), (1, 4, 1.0, "C")
    )


def test_markdown_deciles_with_only_three_weeks(spark, mart):
    weeks = [
        make_fact_row(2, 1, 0, 20, markdown1=1),
        make_fact_row(1, 1, 0, 10, markdown1=3, markdown2=-2),
    ]
    weeks += [
        make_fact_row(3, 1, 0, 30, markdown5=0),
        make_fact_row(4, 1, 0, 40),
        make_fact_row(5, 1, 0, None, markdown1=9),
    ]
    result_df = analytics.sales_by_markdown_decile(spark, mart(*weeks))
    assert rows(result_df, "decile", "avg_spend", "avg_sales") == row_multiset(
        (1, 0, 30), (4, 1, 10), (7, 1, 20)
    )


def test_cube_distinguishes_null_store_type_from_grand_total(spark, mart):
    weeks = make_fact_row(1, 1, 0, 10, store_size=4), make_fact_row(
        1, 1, 7, None, store_size=4
    )
    data_dir = mart(
        *weeks, make_fact_row(2, 1, 0, 5, store_size=0), store_types={2: None}
    )
    result_df = analytics.sales_cube(spark, data_dir).filter("rolled_up IN (3, 7)")
    assert rows(result_df.drop("sales_year", "isholiday")) == row_multiset(
        (3, "A", 1, 2, "10.00", 2.5),
        (3, None, 1, 1, "5.00", None),
        (7, None, 2, 3, "15.00", 2.5),
    )


def test_correlation_is_numerically_stable_for_near_constant_values(spark, mart):
    facts = [
        make_fact_row(
            1,
            1,
            7 * n,
            sales,
            cpi=f"99999.000000{n}",
            fuel_price=3,
            markdown1=n or None,
        )
        for n, sales in enumerate([1, 3, 2])
    ]
    result = analytics.sales_condition_correlation(spark, mart(*facts)).collect()
    by_name = {
        row.condition_name: (row.observations, row.correlation) for row in result
    }
    assert by_name["cpi"] == (3, pytest.approx(0.5, abs=1e-12))
    assert by_name["markdown1"] == (2, pytest.approx(-1))
    assert (by_name["fuel_price"], by_name["markdown2"]) == ((3, None), (0, None))


def test_sales_gap_requires_at_least_14_days(spark, mart):
    sales = [(1, 1, day(days), None, False) for days in (0, 0, 13, 27, 54)]
    result_df = analytics.sales_gaps(
        spark, mart(raw_sales=[*sales, (1, None, day(99), 1, False)])
    )
    assert rows(result_df) == row_multiset(
        (1, 1, day(13), day(27), 1), (1, 1, day(27), day(54), 2)
    )


def test_outlier_must_exceed_five_median_absolute_deviations(spark, mart):
    series = {
        1: [5, 9, 9, 10, 10, 11, 11, 16],
        2: [9, 9, 10, 10, 11, 11, 99],
        3: [1] * 8 + [99],
    }
    sales = [
        (1, d, day(7 * n), v, False)
        for d, amounts in series.items()
        for n, v in enumerate(amounts)
    ]
    result_df = analytics.sales_outliers(spark, mart(raw_sales=sales * 2))
    assert rows(result_df) == row_multiset((1, 1, day(49), "16.00", 10, 1, 6))


def test_indicators_are_forward_filled_per_store(spark, mart):
    observations = [(1, 0, None), (1, 7, 2), (1, 7, 3), (1, 70, None), (2, 77, None)]
    features = [
        (store, day(days), *[None] * 7, cpi, None, False)
        for store, days, cpi in observations
    ]
    result_df = analytics.fill_indicators_forward(spark, mart(raw_features=features))
    filled_rows = collect_rows(result_df.orderBy("date"), "cpi", "cpi_age_days")
    assert filled_rows == [
        (None, None),
        ("3.0000000", 0),
        ("3.0000000", 63),
        (None, None),
    ]


@pytest.fixture
def revised(mart) -> str:
    """Write a mart with corrected, deleted, late-arriving, overlapping and never-valid facts."""
    return mart(
        make_fact_row(1, 1, 0, 10, JANUARY, JUNE, markdown1=5),
        make_fact_row(1, 1, 0, 12, JUNE, markdown2=5),
        make_fact_row(1, 2, 0, 7, JANUARY, JUNE),
        make_fact_row(1, 3, 0, 100, SEPTEMBER),
        make_fact_row(1, 4, 0, None, JANUARY),
        make_fact_row(1, 4, 0, 0, MARCH),
        make_fact_row(1, 5, 0, 1000, JUNE, MARCH),
    )


def test_quality_checks_with_inconsistent_values_across_departments(spark, mart):
    facts = (
        make_fact_row(1, 1, 0, 3, markdown1=4, cpi=1),
        make_fact_row(1, 2, 0, -3, markdown1=2),
        make_fact_row(2, 1, 0, 5),
    )
    sales = [(2, 7, day(0), 5, False), (None, 1, day(0), None, False)]
    data_dir = mart(
        *facts, make_fact_row(1, 1, 371, None, markdown1=0), raw_sales=sales
    )
    assert rows(
        quality.check_store_week_constants(spark, data_dir).drop("date_id")
    ) == row_multiset(
        (1, "markdown1", 2, "2.0000000", "4.0000000"),
        (1, "cpi", 2, "1.0000000", "1.0000000"),
    )
    assert rows(quality.profile_grain_fanout(spark, data_dir)) == row_multiset(
        (2021, 3, 2, 2, 1.5, 6, 4, 1.5), (2022, 1, 1, 1, 1, 0, 0, None)
    )
    assert rows(quality.reconcile_source_to_mart(spark, data_dir)) == row_multiset(
        (1, day(0), 0, 2, "0.00", "0.00"),
        (1, day(371), 0, 1, "0.00", "0.00"),
        (None, day(0), 1, 0, "0.00", "0.00"),
    )


def test_source_profile_reports_coverage_and_quality_metrics(spark, mart):
    sales = [*SALES, SALES[1], (None, 4, "2010-12-31", None, None)]
    data_dir = mart(raw_stores=STORES, raw_sales=sales, raw_features=FEATURES)
    first_date = "2010-12-31"
    last_sales_date = "2012-10-26"
    last_feature_date = "2013-05-03"
    coverage_metrics = (
        3,
        8,
        5,
        first_date,
        last_sales_date,
        2,
        first_date,
        last_feature_date,
        3,
        1,
    )
    quality_metrics = (
        1,
        2,
        1,
        2,
        0.25,
        "-20.00",
        4,
        4,
        last_sales_date,
        1,
        last_feature_date,
        1,
        last_feature_date,
    )
    assert rows(quality.profile_sources(spark, data_dir)) == row_multiset(
        (*coverage_metrics, *quality_metrics)
    )


def test_week_index_is_unaffected_by_new_store(spark, mart):
    existing_store_rows = make_fact_row(1, 1, 0, 100), make_fact_row(1, 1, 7, 300)
    result_df = models.department_week_index(
        spark,
        mart(
            *existing_store_rows, make_fact_row(2, 1, 7, 3), make_fact_row(3, 1, 0, -9)
        ),
    )
    indexes = collect_rows(result_df.orderBy("store_date"), "stores", "week_index")
    assert indexes == [(1, pytest.approx(0.5)), (2, pytest.approx(1.5))]


def test_smoothing_breaks_ties_by_smallest_alpha(spark, mart):
    series = {1: [5], 2: [10, 20], 3: [0, 10, 10]}
    facts = (
        make_fact_row(1, dept, 14 * n, v)
        for dept, amounts in series.items()
        for n, v in enumerate(amounts)
    )
    result_df = models.smoothed_sales_forecast(spark, mart(*facts)).orderBy("dept_id")
    assert collect_rows(result_df, "weeks", "alpha", "forecast", "rmse") == [
        (1, 0.1, 5, None),
        (2, 0.1, pytest.approx(11), pytest.approx(10)),
        (3, 0.9, pytest.approx(9.9), pytest.approx((101 / 2) ** 0.5)),
    ]
