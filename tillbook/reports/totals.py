"""Aggregations for the ten reports, returned unsorted and as exact decimals.

`weeks` is the store-week view and `facts` is the current facts view. Totals are net of returns,
ignore nulls, and are null if every input value is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import temperature_band_floor
from tillbook.schemas import MARKDOWNS


def sales_by_store_holiday(rows: DataFrame) -> DataFrame:
    """Sum sales by store and unmodified holiday flag. Accepts either view."""
    return _sales_by(rows, "store_id", "isholiday")


def sales_by_temperature_year(weeks: DataFrame) -> DataFrame:
    """Sum sales by year and ten-degree temperature band, excluding null temperatures."""
    temperature = F.col("temperature")
    band = temperature_band_floor(temperature).alias("temp_band")
    return _sales_by(weeks.filter(temperature.isNotNull()), "sales_year", band)


def sales_by_store_size(weeks: DataFrame) -> DataFrame:
    """Sum sales by store, type and size. A store whose size varies has multiple rows."""
    return _sales_by(weeks, "store_id", "store_type", "store_size")


def sales_by_type_month(weeks: DataFrame) -> DataFrame:
    """Sum sales by store type and calendar month, across all years."""
    return _sales_by(weeks, "store_type", "sales_month")


def markdowns_by_year_store(weeks: DataFrame) -> DataFrame:
    """Sum each markdown by year and store, counting each store-week once."""
    sums = [F.sum(name).alias(name) for name in MARKDOWNS]
    return weeks.groupBy("sales_year", "store_id").agg(*sums)


def sales_by_store_type(weeks: DataFrame) -> DataFrame:
    """Sum sales by store type and store."""
    return _sales_by(weeks, "store_type", "store_id")


def fuel_price_by_year(weeks: DataFrame) -> DataFrame:
    """Compute the average, min and max fuel price per year, weighting store-weeks equally."""
    # Decimal `avg` adds only four digits of scale, too few to round correctly near a half cent.
    mean = F.try_divide(F.sum("fuel_price"), F.count("fuel_price"))
    return weeks.groupBy("sales_year").agg(
        mean.alias("avg_fuel_price"),
        F.min("fuel_price").alias("min_fuel_price"),
        F.max("fuel_price").alias("max_fuel_price"),
    )


def sales_by_date(rows: DataFrame) -> DataFrame:
    """Sum sales by week across all stores. Accepts either view."""
    return _sales_by(rows, "store_date")


def sales_by_cpi(weeks: DataFrame) -> DataFrame:
    """Sum sales by exact consumer price index value, excluding rows with a null CPI."""
    return _sales_by(weeks.filter(F.col("cpi").isNotNull()), "cpi")


def sales_by_department(facts: DataFrame) -> DataFrame:
    """Sum sales by department across all stores."""
    return _sales_by(facts, "dept_id")


def _sales_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    sales_col = (
        "weekly_sales" if "weekly_sales" in rows.columns else "store_weekly_sales"
    )
    return rows.groupBy(*keys).agg(F.sum(sales_col).alias("total_sales"))
