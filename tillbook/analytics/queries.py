"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import anomalies, assortment, conditions, markdowns, series
from tillbook.functions.values import normalize_code
from tillbook.operators.asof import as_of_join
from tillbook.plans.star import read_facts, read_facts_by_pair, read_store_weeks
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source, write_table


def sales_with_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales message with its store's type and size as of the message timestamp."""
    message_cols = ["message_id", "store", "weekly_sales", "updated_at"]
    sales = scan_source(spark, data_dir, "sales_feed").select(*message_cols)
    stores = scan_source(spark, data_dir, "store_feed").withColumn(
        "type", normalize_code("type")
    )
    return as_of_join(sales, stores, ["store"], "updated_at", "message_id").select(
        *message_cols,
        F.col("state.message_id").alias("store_message_id"),
        F.col("state.type").alias("store_type"),
        F.col("state.size").alias("store_size"),
    )


def fill_indicators_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing CPI and unemployment values for each store."""
    return conditions.fill_indicators_forward(
        scan_source(spark, data_dir, "raw_features")
    )


def sales_condition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each department's weekly sales with each of the nine trading conditions."""
    return conditions.sales_correlations(read_facts(spark, data_dir))


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between reported weeks for each store and department."""
    return anomalies.find_sales_gaps(scan_source(spark, data_dir, "raw_sales"))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in raw weekly sales for each store and department."""
    return anomalies.sales_outliers(scan_source(spark, data_dir, "raw_sales"))


def allocate_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store-week's markdowns to its departments, exact to the cent."""
    return markdowns.allocate_markdowns(read_facts(spark, data_dir))


def sales_by_markdown_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize store-week sales by store type and markdown spend decile."""
    return markdowns.sales_by_markdown_decile(read_store_weeks(spark, data_dir))


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales with the same weeks of the prior year."""
    return series.comparable_store_growth(read_store_weeks(spark, data_dir))


def chain_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly year-over-year growth by comparable, entering and leaving stores."""
    return series.growth_bridge(read_store_weeks(spark, data_dir))


def returns_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each department's yearly sales into gross sales and returns, which reports net out."""
    return assortment.returns_by_department(read_facts(spark, data_dir))


def rolling_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior-week, 4-week average, 13-week and year-to-date sales per department-week."""
    return series.rolling_sales(read_facts_by_pair(spark, data_dir))


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's sales in each holiday week with nearby non-holiday weeks."""
    return series.holiday_lift(read_facts_by_pair(spark, data_dir))


def top_departments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five departments by sales per store and year, with their share of sales."""
    return assortment.top_departments_per_store(read_facts(spark, data_dir))


def pair_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank store-department pairs and assign ABC classes by cumulative share of sales."""
    return assortment.assign_abc_classes(read_facts(spark, data_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return sales by store type, year and holiday flag, with all subtotals."""
    cube = assortment.sales_cube(read_store_weeks(spark, data_dir))
    return write_table(cube, f"{output or scratch_folder(spark, 'cube')}/sales_cube")
