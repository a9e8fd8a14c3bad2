"""Weekly sales time series. A cell is one store-department-week.

Windows are partitioned by store-department pair or by store, with one row per week, so partition
size is bounded by the date range regardless of store size. Frames use date ranges rather than row
offsets, and missing weeks are never treated as zero sales.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.values import (
    parse_holiday_flag,
    safe_divide,
    divide_if_positive,
    sum_or_zero,
)
from tillbook.schemas import CELL_KEY, MONEY_TOTAL, PAIR_KEY
from tillbook.sizing import sized_for
from tillbook.sources.scratch import materialize

DAYS_IN_52_WEEKS = 364


def cells(facts: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate facts with non-null sales into `weekly_sales` and any `aggregates` per cell."""
    return (
        facts.filter(F.col("store_weekly_sales").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("store_weekly_sales").alias("weekly_sales"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def cells_with_holidays(facts: DataFrame) -> DataFrame:
    """Return `cells` with an additional boolean `is_holiday` column."""
    return cells(facts, is_holiday=F.bool_or(parse_holiday_flag("isholiday")))


def rolling_sales(facts: DataFrame) -> DataFrame:
    """Compute prior-week sales, 4-week average, 13-week sum and year-to-date sales per cell."""
    sales = F.col("weekly_sales")
    pair_window = _date_ordered_window(*PAIR_KEY)
    ytd_window = _date_ordered_window(*PAIR_KEY, F.year("store_date"))
    sum_and_count = [
        _sum_over_day_range(value, pair_window, -27, 0) for value in (sales, F.lit(1))
    ]
    return cells(facts).withColumns(
        {
            "prior_week_sales": F.max(sales).over(pair_window.rangeBetween(-7, -7)),
            "avg_4_weeks": safe_divide(*sum_and_count),
            "sum_13_weeks": _sum_over_day_range(sales, pair_window, -90, 0).cast(
                MONEY_TOTAL
            ),
            "year_to_date": F.sum(sales).over(ytd_window).cast(MONEY_TOTAL),
        }
    )


def holiday_lift(facts: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute sales lift per department and holiday week.

    The baseline is the same stores' average non-holiday sales within `baseline_days`. Baseline
    sales are grouped by week count and summed exactly before decimal division, so baselines that
    cancel out give zero and a null lift.
    """
    sales = F.col("weekly_sales")
    is_non_holiday = ~F.col("is_holiday")
    nearby_sales, nearby_weeks = (
        _sum_over_day_range(
            F.when(is_non_holiday, value),
            _date_ordered_window(*PAIR_KEY),
            -baseline_days,
            baseline_days,
        )
        for value in (sales, F.lit(1))
    )
    # The quotients have scale 16. Rounding their sum to 13 places removes division rounding error.
    baselines = F.sum("nearby").cast("decimal(24,2)") / F.col("weeks").cast(
        "decimal(13,0)"
    )
    lift_df = (
        cells_with_holidays(facts)
        .withColumns({"nearby": nearby_sales, "weeks": nearby_weeks})
        .filter(~is_non_holiday & (F.col("weeks") > 0))
        .groupBy("dept_id", "store_date", "weeks")
        .agg(
            F.count("*").alias("cells"),
            F.sum(sales).alias("sales"),
            baselines.alias("baselines"),
        )
        .groupBy("dept_id", "store_date")
        .agg(
            F.sum("cells").alias("stores"),
            F.sum("sales").cast(MONEY_TOTAL).alias("holiday_sales"),
            F.round(F.sum("baselines"), 13).cast("double").alias("baseline_sales"),
        )
        .withColumn(
            "lift", divide_if_positive(F.col("holiday_sales"), F.col("baseline_sales"))
        )
    )
    with sized_for(facts):
        return materialize(lift_df)


def comparable_store_growth(store_weeks: DataFrame) -> DataFrame:
    """Compute growth per store and year, using only weeks that also had sales 52 weeks earlier."""
    prior_year_window = _date_ordered_window("store_id").rangeBetween(
        -DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS
    )
    return (
        store_weeks.withColumn(
            "year_ago", F.max("weekly_sales").over(prior_year_window)
        )
        .dropna(subset=["weekly_sales", "year_ago"])
        .groupBy("store_id", "sales_year")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("weekly_sales").cast(MONEY_TOTAL).alias("total_sales"),
            F.sum("year_ago").cast(MONEY_TOTAL).alias("prior_sales"),
        )
        .withColumn(
            "growth_ratio",
            divide_if_positive(F.col("total_sales"), F.col("prior_sales")),
        )
    )


def growth_bridge(store_weeks: DataFrame) -> DataFrame:
    """Break down chain-wide year-over-year growth for each week with data 52 weeks earlier.

    `prior_sales + comparable_change + entering_sales - leaving_sales = total_sales`, where a store
    is comparable if it has sales in both weeks, and entering or leaving if in only one.
    """
    sales = F.col("weekly_sales")
    current_sales = F.col("now")
    prior_sales = F.col("then")
    non_null_df = store_weeks.filter(sales.isNotNull())
    current_year_df = non_null_df.select("store_id", "store_date", sales.alias("now"))
    shifted_date = F.date_add("store_date", DAYS_IN_52_WEEKS).alias("store_date")
    prior_year_df = non_null_df.select("store_id", shifted_date, sales.alias("then"))
    components = {
        "prior_sales": prior_sales,
        "comparable_change": current_sales - prior_sales,
        "entering_sales": F.when(prior_sales.isNull(), current_sales),
        "leaving_sales": F.when(current_sales.isNull(), prior_sales),
        "total_sales": current_sales,
    }
    return (
        current_year_df.join(prior_year_df, ["store_id", "store_date"], "full")
        .groupBy("store_date")
        .agg(
            F.count(current_sales - prior_sales).alias("comparable_stores"),
            *(
                sum_or_zero(expr).cast(MONEY_TOTAL).alias(name)
                for name, expr in components.items()
            ),
            ((F.count(current_sales) > 0) & (F.count(prior_sales) > 0)).alias(
                "in_both_years"
            ),
        )
        .filter("in_both_years")
        .drop("in_both_years")
    )


def _date_ordered_window(*partition_cols: Column | str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date("store_date"))


def _sum_over_day_range(
    value: Column, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum `value` from `start` to `end` days relative to the current row, inclusive.

    Uses the difference of two running sums, because Spark recomputes a sliding frame for every row
    but updates an expanding frame incrementally.
    """
    sum_through_end, sum_before_start = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
        for offset in (end, start - 1)
    )
    return sum_through_end - F.coalesce(sum_before_start, F.lit(0))
