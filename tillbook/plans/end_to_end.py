"""End-to-end pipeline from landed CSV files through raw tables and the star schema to reports."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_id
from tillbook.functions.values import sum_non_null
from tillbook.operators.scd import current_versions
from tillbook.plans.build import Checks, refresh
from tillbook.plans.corrections import plan_corrections
from tillbook.plans.staging import Extract
from tillbook.plans.star import MART_TABLES, Mart, date_dim
from tillbook.plans.warehouse import TRACKED, Warehouse
from tillbook.quality.suites import mart_suite, source_suite
from tillbook.reports.finishing import normalize_result
from tillbook.reports.publish import export_reports
from tillbook.schemas import FACT_KEY, MARKDOWNS, PAIR_KEY
from tillbook.session import run_in_parallel
from tillbook.sizing import sized_for
from tillbook.sources.landing import load_landing
from tillbook.sources.tables import write_table


def apply_delivery(warehouse: Warehouse, landing_dir: str, run_time: datetime) -> Mart:
    """Upsert a partial CSV delivery into an existing mart, test it and republish the reports.

    Files are loaded under `deliveries/<run time>` and reports are written to `reports/`. Test
    results are recorded in `tests/`; failures do not stop the run. Applying a delivery is
    idempotent, so an interrupted run can be completed by rerunning it.
    """
    root = warehouse.root
    tables = [warehouse.stored(name) for name in MART_TABLES]
    if any(table is None for table in tables):
        raise FileNotFoundError(
            f"a partial delivery needs a whole mart at {root} or its seed"
        )
    existing = Mart(*tables)
    warehouse.check_run_time(run_time)
    with sized_for(*tables):
        return _apply_delivery(warehouse, existing, landing_dir, run_time)


def _apply_delivery(
    warehouse: Warehouse, existing: Mart, landing_dir: str, run_time: datetime
) -> Mart:
    spark, root = warehouse.spark, warehouse.root
    delivery_dir = f"{root}/deliveries/{run_time:%Y%m%dT%H%M%S}"
    load_files = partial(load_landing, spark, landing_dir, delivery_dir)
    run_in_parallel(spark, load_files, partial(warehouse.start_from, existing))
    incoming = Extract.read(spark, delivery_dir)
    validated = warehouse.screen_extract(incoming)

    weeks = date_dim(validated.sales, validated.features)
    changes = plan_corrections(warehouse, validated, validated, weeks, run_time)
    upserts = (
        partial(warehouse.table(name).draft_upsert, df) for name, df in changes.items()
    )
    for draft in run_in_parallel(spark, *upserts):
        if not draft.written.isEmpty():
            draft.publish()

    mart = Mart.read(spark, root)
    stores = _with_stored_stores(incoming.stores, existing.store_dim)
    new_keys = validated.sales.select(*PAIR_KEY, date_id("store_date"))
    all_keys = (
        current_versions(existing.fact_history)
        .select(*FACT_KEY)
        .union(new_keys)
        .distinct()
    )
    run_in_parallel(
        spark,
        lambda: source_suite(replace(incoming, stores=stores)).run(
            f"{root}/tests/source"
        ),
        lambda: mart_suite(mart, stores, all_keys).run(f"{root}/tests/mart"),
        partial(export_reports, mart, f"{root}/reports"),
    )
    return mart


def load_build_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    run_time: datetime,
    checks: Checks = Checks.RECORD,
) -> DataFrame:
    """Load new files, build the mart from all raw rows so far, and write the store summary.

    All data is written under `output_dir`. Each step is idempotent, so rerunning the same call
    resumes after a failure or picks up newly landed files.
    """
    load_landing(spark, landing_dir, output_dir)
    build = refresh(
        Warehouse(spark, output_dir), Extract.read(spark, output_dir), run_time, checks
    )
    summary = normalize_result(store_summary(build.mart.store_week()))
    return write_table(summary, f"{output_dir}/store_summary")


def store_summary(store_weeks: DataFrame) -> DataFrame:
    """Aggregate week counts, sales and markdowns by store and holiday flag."""
    return store_weeks.groupBy("store_id", "isholiday").agg(
        F.max("store_type").alias("store_type"),
        F.count("*").alias("weeks"),
        F.sum("weekly_sales").alias("total_sales"),
        F.sum(sum_non_null(MARKDOWNS)).alias("total_markdown"),
    )


def _with_stored_stores(incoming: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Build the full store list by adding existing stores that are missing from the delivery."""
    attributes = (F.max(name).alias(name) for name in TRACKED["store_dim"])
    existing = store_dim.groupBy("store_id").agg(*attributes)
    return incoming.unionByName(existing.join(incoming, "store_id", "left_anti"))
