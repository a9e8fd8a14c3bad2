"""Atomically publish the ten reports and their five chart datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.values import sum_or_zero, sum_non_null
from tillbook.operators.joins import union_all
from tillbook.plans.star import Mart, query_views, store_week
from tillbook.quality.checks import (
    check_expression,
    check_has_numbers,
    check_not_empty,
    has_number,
)
from tillbook.quality.suite import ModelTests, Suite
from tillbook.reports import finishing, standard
from tillbook.reports.standard import REPORTS, Report
from tillbook.session import run_in_parallel, create_literal_df
from tillbook.sources.commits import CommitFolder
from tillbook.sources.parquet import read_parquet, write_parquet
from tillbook.sources.scratch import materialize

_CONTROL_TOTALS_SCHEMA = "row_count bigint, control_total double, published boolean"


@dataclass(frozen=True)
class Release:
    """Row counts and control totals for the reports and chart datasets in a release."""

    reports: DataFrame
    finished: DataFrame


@dataclass(frozen=True)
class _Dataset:
    """A dataset's exact aggregates, measures to validate, control total and formatted output."""

    figures: DataFrame
    measures: tuple[str, ...]
    control_total: Column
    shown: DataFrame


def export_release(mart: Mart, output: str) -> Release:
    """Compute all fifteen datasets from one snapshot of the mart and publish them under `output`.

    If any dataset is empty or has no finite measure value, nothing is written to `output` and the
    previous release remains current.
    """
    spark = mart.fact_history.sparkSession
    weeks, report_dfs = _compute_reports(mart)
    reports = {
        report.name: _build_report_dataset(report, df)
        for report, df in report_dfs.items()
    }
    charts = _build_chart_datasets(weeks, report_dfs)
    datasets = reports | charts
    stats = union_all(
        _compute_control_totals(*item) for item in datasets.items()
    ).collect()
    if publishable := all(row.rows_with_numbers > 0 for row in stats):
        _write_release(spark, datasets, output)
    controls = {
        row.dataset: (row.row_count, row.control_total, publishable) for row in stats
    }
    report_rows = [(report.number, *controls[report.name]) for report in REPORTS]
    chart_rows = [(name, *controls[name]) for name in charts]
    return Release(
        create_literal_df(
            spark, report_rows, f"report_no int, {_CONTROL_TOTALS_SCHEMA}"
        ),
        create_literal_df(
            spark, chart_rows, f"dataset string, {_CONTROL_TOTALS_SCHEMA}"
        ),
    )


def export_reports(mart: Mart, output: str) -> DataFrame:
    """Publish a release and return the row count and control total of each report."""
    return export_release(mart, output).reports


def export_sql(mart: Mart, statement: str, output: str) -> DataFrame:
    """Query the mart's views, then write and return the full result, normalized for charting."""
    result = query_views(mart.fact_history.sparkSession, mart.views(), statement)
    return write_parquet(finishing.normalize_result(result), output)


def report_suite(mart: Mart) -> Suite:
    """Build tests that each report has rows and numeric values, and that sales totals reconcile."""
    total_sales = mart.fact_current().agg(F.sum("store_weekly_sales")).first()[0]
    fact_total = F.lit(total_sales).alias("in_facts")
    models = []
    for report, df in _compute_reports(mart)[1].items():
        tests = ModelTests(report.name)
        tests.expect_none("not_empty", check_not_empty(df))
        tests.expect_none("has_numbers", check_has_numbers(df, report.measures))
        if report.covers_all_sales:
            sums = df.agg(F.sum("total_sales").alias("in_report"), fact_total)
            tests.expect_none(
                "all_sales", check_expression(sums, F.expr("in_report <=> in_facts"))
            )
        models.append(tests)
    return Suite(*models)


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one dataset from the latest release under `output`."""
    return read_release(spark, output, name)[name]


def read_release(spark: SparkSession, output: str, *names: str) -> dict[str, DataFrame]:
    """Read several datasets from the same release, even if another is published concurrently."""
    release_path = CommitFolder(spark, output).latest_path()
    return {name: read_parquet(spark, f"{release_path}/{name}") for name in names}


def _compute_reports(mart: Mart) -> tuple[DataFrame, dict[Report, DataFrame]]:
    """Materialize and return the store-week view and each report's aggregates."""
    facts = mart.fact_current()
    # Nine reports read the store-week view, so the facts are rolled up once for all of them.
    weeks = materialize(store_week(facts))
    views = {"fact_current": facts, "store_week": weeks}
    actions = [
        partial(materialize, report.compute(views[report.view])) for report in REPORTS
    ]
    return weeks, dict(
        zip(REPORTS, run_in_parallel(facts.sparkSession, *actions), strict=True)
    )


def _build_report_dataset(report: Report, df: DataFrame) -> _Dataset:
    control_total = sum_non_null(map(F.sum, report.measures))
    return _Dataset(df, report.measures, control_total, report.present(df))


def _build_chart_datasets(
    weeks: DataFrame, report_dfs: Mapping[Report, DataFrame]
) -> dict[str, _Dataset]:
    """Build the chart datasets. Control totals use a single grain to avoid double counting."""

    def build_dataset(
        df: DataFrame, measure: str, control_filter: str = "true"
    ) -> _Dataset:
        control_total = F.sum(F.when(F.expr(control_filter), F.col(measure)))
        return _Dataset(df, (measure,), control_total, finishing.normalize_result(df))

    bands = finishing.sales_by_temperature_band(
        report_dfs[standard.BY_TEMPERATURE_YEAR]
    )
    series = finishing.markdown_series(report_dfs[standard.MARKDOWNS_BY_YEAR_STORE])
    shares = finishing.store_type_share(report_dfs[standard.BY_STORE_TYPE])
    calendar_parts = finishing.sales_by_calendar_part(report_dfs[standard.BY_DATE])
    coverage = build_dataset(finishing.markdown_coverage(weeks), "recorded_weeks")
    return {
        "sales_by_temperature_band": build_dataset(
            bands.sort("sales_year", "band_key"), "total_sales"
        ),
        "markdown_series": build_dataset(series, "total", "selection = 'All stores'"),
        "markdown_coverage": replace(
            coverage, control_total=sum_or_zero("recorded_weeks")
        ),
        "store_type_share": build_dataset(shares, "total_sales"),
        "sales_by_calendar_part": build_dataset(
            calendar_parts, "total_sales", "grain = 'year'"
        ),
    }


def _compute_control_totals(name: str, dataset: _Dataset) -> DataFrame:
    return dataset.figures.agg(
        F.lit(name).alias("dataset"),
        F.count("*").alias("row_count"),
        F.count_if(has_number(dataset.measures)).alias("rows_with_numbers"),
        dataset.control_total.cast("double").alias("control_total"),
    )


def _write_release(
    spark: SparkSession, datasets: Mapping[str, _Dataset], output: str
) -> None:
    releases = CommitFolder(spark, output)
    commit = releases.begin("release")
    folder = releases.path(commit)
    writes = (
        partial(d.shown.write.parquet, f"{folder}/{name}")
        for name, d in datasets.items()
    )
    run_in_parallel(spark, *writes)
    releases.finish(commit)
