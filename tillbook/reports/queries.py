"""Chart-ready report queries over the mart in a data directory, with measures as floats."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.star import Mart, read_facts, read_store_weeks
from tillbook.reports import finishing, standard, totals
from tillbook.reports.finishing import normalize_result
from tillbook.reports.publish import (
    export_release,
    export_reports,
    export_sql,
    report_suite,
)
from tillbook.sources.scratch import materialize, scratch_folder

FACTS_WITH_STORE_WEEK_SQL = """
    SELECT STORE_ID, F.DEPT_ID, STORE_DATE, F.ISHOLIDAY, F.STORE_WEEKLY_SALES, F.MARKDOWN1,
           W.STORE_TYPE, W.WEEKLY_SALES
    FROM FACT_CURRENT F JOIN STORE_WEEK W USING (STORE_ID, STORE_DATE)
"""


def sales_by_store_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: each store's sales in holiday and non-holiday weeks."""
    return standard.BY_STORE_HOLIDAY.build(read_facts(spark, data_dir))


def sales_by_temperature_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: sales per year and ten-degree temperature band."""
    return standard.BY_TEMPERATURE_YEAR.build(
        read_store_weeks(spark, data_dir, labels=False)
    )


def sales_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 grouped into labelled bands. The lowest and highest bands are open-ended."""
    report = totals.sales_by_temperature_year(
        read_store_weeks(spark, data_dir, labels=False)
    )
    bands = finishing.sales_by_temperature_band(report)
    return normalize_result(bands).orderBy("sales_year", "band_key")


def sales_by_store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: sales by store and store size."""
    return standard.BY_STORE_SIZE.build(read_store_weeks(spark, data_dir))


def sales_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: sales per store type and calendar month, across all years."""
    return standard.BY_TYPE_MONTH.build(read_store_weeks(spark, data_dir))


def markdowns_by_year_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: yearly totals of the five markdowns per store."""
    return standard.MARKDOWNS_BY_YEAR_STORE.build(
        read_store_weeks(spark, data_dir, labels=False)
    )


def markdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5 as a dense labelled series, per store and across all stores."""
    report = totals.markdowns_by_year_store(
        read_store_weeks(spark, data_dir, labels=False)
    )
    return normalize_result(finishing.markdown_series(materialize(report)))


def markdown_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markdown data coverage by year, to distinguish missing data from zero."""
    return finishing.markdown_coverage(read_store_weeks(spark, data_dir, labels=False))


def sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: each store's sales and rank within its store type."""
    return standard.BY_STORE_TYPE.build(read_store_weeks(spark, data_dir))


def store_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6 as the share of sales for store types A, B and C."""
    report = totals.sales_by_store_type(read_store_weeks(spark, data_dir))
    return normalize_result(finishing.store_type_share(report))


def fuel_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: average, minimum and maximum fuel price per year."""
    return standard.FUEL_PRICE_BY_YEAR.build(
        read_store_weeks(spark, data_dir, labels=False)
    )


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: weekly sales across all stores."""
    return standard.BY_DATE.build(read_facts(spark, data_dir))


def sales_by_calendar_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8 by year, by month and by day of month, including empty periods."""
    report = totals.sales_by_date(read_facts(spark, data_dir))
    return normalize_result(finishing.sales_by_calendar_part(report))


def sales_by_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: sales per consumer price index value."""
    return standard.BY_CPI.build(read_store_weeks(spark, data_dir, labels=False))


def sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10: sales per department, with the top five flagged and labelled."""
    return standard.BY_DEPARTMENT.build(read_facts(spark, data_dir))


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all ten reports, unless any has no data, and return their control totals."""
    return export_reports(
        Mart.read(spark, data_dir), output or scratch_folder(spark, "reports")
    )


def publish_finished_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish like `publish_reports`, but return the control totals of the five chart datasets."""
    mart = Mart.read(spark, data_dir)
    return export_release(mart, output or scratch_folder(spark, "reports")).finished


def export_sql_result(
    spark: SparkSession,
    data_dir: str,
    statement: str = FACTS_WITH_STORE_WEEK_SQL,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL query over the reporting views, then write and return the full result."""
    output_path = output or f"{scratch_folder(spark, 'export')}/result"
    return export_sql(Mart.read(spark, data_dir), statement, output_path)


def report_test_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all ten reports without publishing, to find any that would block a release."""
    return report_suite(Mart.read(spark, data_dir)).run(
        output or scratch_folder(spark, "tests")
    )
