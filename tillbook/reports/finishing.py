"""Format report totals for charts with labels, ranks, shares and explicit rows for missing data.

Each function takes the result of one function in `totals`. Ranks and labels are computed on
exact decimals; `normalize_result` casts the decimals to doubles as the final step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions import labels
from tillbook.functions.values import parse_holiday_flag
from tillbook.operators.joins import densify
from tillbook.operators.ranking import flag_top_n, rank_in_group, share_of_total
from tillbook.schemas import MARKDOWNS, STORE_TYPES
from tillbook.session import create_literal_df

TOP_DEPARTMENTS = 5
# Period counts for the calendar grains that show every period, even those without data.
FULL_GRAINS = {"month": 12, "day": 31}


def normalize_result(df: DataFrame, keep_exact: Sequence[str] = ()) -> DataFrame:
    """Lowercase column names and cast decimal columns not in `keep_exact` to double.

    The cast is needed because charting tools mishandle decimals.
    """
    columns = []
    for field in df.schema:
        needs_cast = (
            isinstance(field.dataType, DecimalType) and field.name not in keep_exact
        )
        column = df["`{}`".format(field.name.replace("`", "``"))]
        columns.append(
            (column.cast("double") if needs_cast else column).alias(field.name.lower())
        )
    return df.select(*columns)


def sales_by_week_type(by_store_holiday: DataFrame) -> DataFrame:
    """Label each row's week type, accepting any supported format of the holiday flag."""
    week_type = F.when(parse_holiday_flag("isholiday"), "Holiday weeks").otherwise(
        "Other weeks"
    )
    return by_store_holiday.select(
        "store_id", "isholiday", week_type.alias("week_type"), "total_sales"
    )


def sales_by_temperature_band(by_temperature_year: DataFrame) -> DataFrame:
    """Sum sales by year and labelled temperature band, merging extremes into open-ended bands."""
    return (
        by_temperature_year.withColumn("band_key", labels.band_key(F.col("temp_band")))
        .groupBy(
            "sales_year", "band_key", labels.band_label(F.col("band_key")).alias("band")
        )
        .agg(F.sum("total_sales").alias("total_sales"))
    )


def sales_by_type_month_named(by_type_month: DataFrame) -> DataFrame:
    """Add month names and flag each store type's last month (at most 12 rows per window)."""
    last_month = F.max("sales_month").over(Window.partitionBy("store_type"))
    return by_type_month.select(
        "store_type",
        "sales_month",
        labels.month_name("sales_month").alias("month_name"),
        "total_sales",
        (F.col("sales_month") == last_month).alias("is_last"),
    )


def markdown_series(by_year_store: DataFrame) -> DataFrame:
    """Return labelled totals by year and markdown, for each store and for all stores combined.

    Every selection includes every year, so a year without data is a null rather than a missing row.
    """
    year = F.col("sales_year")
    all_years = by_year_store.agg(F.collect_set(year)).scalar()
    store_year_spine = (
        by_year_store.select("store_id")
        .distinct()
        .withColumn("years", all_years)
        .select("store_id", F.explode("years").alias("sales_year"))
    )
    markdown_cols = {
        f"MarkDown{number}": name for number, name in enumerate(MARKDOWNS, start=1)
    }
    store = labels.prefixed_label("Store ", F.col("store_id"))
    return (
        by_year_store.unionByName(store_year_spine, allowMissingColumns=True)
        .groupingSets([[year, "store_id"], [year]], year, "store_id")
        .agg(
            F.when(F.grouping("store_id") == 1, "All stores")
            .otherwise(store)
            .alias("selection"),
            *(
                F.sum(column).alias(display_name)
                for display_name, column in markdown_cols.items()
            ),
        )
        .unpivot(["selection", "sales_year"], list(markdown_cols), "markdown", "total")
        .withColumn("label", labels.money_label(F.col("total")))
    )


def markdown_coverage(store_weeks: DataFrame) -> DataFrame:
    """Summarize markdown coverage by year: store-week counts, first recorded date and status."""
    markdown_date = F.when(F.coalesce(*MARKDOWNS).isNotNull(), F.col("store_date"))
    return store_weeks.groupBy("sales_year").agg(
        F.count("*").alias("store_weeks"),
        F.count(markdown_date).alias("recorded_weeks"),
        F.min(markdown_date).alias("first_recorded"),
        F.when(F.count(markdown_date) == 0, "Not recorded")
        .otherwise("Recorded")
        .alias("status"),
    )


def stores_ranked_in_type(by_store_type: DataFrame) -> DataFrame:
    """Label the stores and rank them by descending sales within each store type."""
    ranked = rank_in_group(
        by_store_type, ["store_type"], "total_sales", "store_id", "rank_in_type"
    )
    label = labels.prefixed_label("Store ", F.col("store_id")).alias("label")
    return ranked.select("store_type", "store_id", label, "total_sales", "rank_in_type")


def store_type_share(by_store_type: DataFrame) -> DataFrame:
    """Return sales and share for each of types A, B and C, excluding other types from the total."""
    type_rows = [[name] for name in STORE_TYPES]
    domain = create_literal_df(
        by_store_type.sparkSession, type_rows, "store_type string"
    )
    totals = by_store_type.groupBy("store_type").agg(
        F.sum("total_sales").alias("total_sales")
    )
    label = labels.prefixed_label("Type ", F.col("store_type")).alias("label")
    densified = densify(totals, domain, ["store_type"]).select(
        "store_type", label, "total_sales"
    )
    return share_of_total(densified, "total_sales")


def fuel_price_labelled(by_year: DataFrame) -> DataFrame:
    """Add a formatted label for the average fuel price."""
    return by_year.withColumn("label", labels.price_label(F.col("avg_fuel_price")))


def sales_by_calendar_part(by_date: DataFrame) -> DataFrame:
    """Sum sales by year, by month and by day of month, attributing each whole week to its date."""
    date_parts = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    periods = [
        (grain, n) for grain, count in FULL_GRAINS.items() for n in range(1, count + 1)
    ]
    period_spine = create_literal_df(
        by_date.sparkSession, periods, "grain string, period int"
    )
    return (
        by_date.withColumns(
            {grain: part_fn("store_date") for grain, part_fn in date_parts.items()}
        )
        .unpivot("total_sales", list(date_parts), "grain", "period")
        .unionByName(period_spine, allowMissingColumns=True)
        .groupBy("grain", "period")
        .agg(F.sum("total_sales").alias("total_sales"))
        .withColumn("label", labels.money_label(F.col("total_sales")))
    )


def top_departments(by_department: DataFrame, n: int = TOP_DEPARTMENTS) -> DataFrame:
    """Classify departments as top `n` by sales or other, and label the top `n` totals."""
    is_top = F.col("is_top")
    return flag_top_n(by_department, "total_sales", n, "dept_id").select(
        "dept_id",
        "total_sales",
        F.when(is_top, f"Top {n} departments")
        .otherwise("Other departments")
        .alias("dept_group"),
        F.when(is_top, labels.money_label(F.col("total_sales"))).alias("label"),
    )
