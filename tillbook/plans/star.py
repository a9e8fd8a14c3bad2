"""Star schema definitions: the dimension and fact tables and the two reporting views."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import calendar_columns, date_id
from tillbook.functions.values import to_yn_flag
from tillbook.operators.groups import groups_fit_tasks
from tillbook.operators.joins import join_broadcast_or_salted, join_salted
from tillbook.operators.scd import START, current_versions
from tillbook.schemas import (
    CONDITIONS,
    FACT_KEY,
    FACT_VALUES,
    MARKDOWNS,
    MONEY_TOTAL,
    PAIR_KEY,
    STORE_WEEK_KEY,
)
from tillbook.sizing import partition_by, repartition_large_splits
from tillbook.sources.tables import scan_source

MART_TABLES = ("date_dim", "store_dim", "fact_history")
DEPARTMENTS_PER_BLOCK = 128
WEEK_LABELS = ("isholiday", "store_type")
_VIEW_LOCK = RLock()


def department_block() -> Column:
    """Bucket `dept_id` into blocks of consecutive department IDs.

    Facts are stored and shuffled by store and block. This co-locates a typical store's rows, so
    its weeks aggregate before the next shuffle, while a store with many departments is split
    across partitions.
    """
    return F.expr(f"dept_id DIV {DEPARTMENTS_PER_BLOCK}")


def quarter() -> Column:
    """Return the quarter of `date_id` as YYYYQ. The fact history is partitioned by quarter."""
    return F.expr("date_id DIV 10000 * 10 + (date_id DIV 100 % 100 + 2) DIV 3")


def count_holiday_flags(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Count true, false and null holiday flags per date across both tables, keeping null dates."""
    flag = F.col("is_holiday")
    return (
        sales.select("store_date", "is_holiday")
        .unionByName(features.select("store_date", "is_holiday"))
        .groupBy("store_date")
        .agg(
            F.count_if(flag).alias("true_rows"),
            F.count_if(~flag).alias("false_rows"),
            F.count_if(flag.isNull()).alias("null_rows"),
        )
    )


def date_dim(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Build one row per week, with or without sales, flagged as a holiday if any source row is."""
    return (
        count_holiday_flags(sales, features)
        .filter(F.col("store_date").isNotNull())
        .select(
            date_id("store_date").alias("date_id"),
            "store_date",
            to_yn_flag(F.col("true_rows") > 0).alias("isholiday"),
        )
    )


def store_dim(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build one row per store-department pair with sales. `stores` must be unique by store."""
    store_depts = sales.select(*PAIR_KEY).dropna().distinct()
    return join_salted(store_depts, stores, ["store_id"], F.col("dept_id"), "left")


def fact_source(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Enrich each sales row with store size and store-week features, null where unmatched.

    `features` and `stores` must be unique by join key to preserve the sales row count. When either
    is too large to broadcast, salting spreads a large store's rows across tasks. Features are
    joined last to keep the rows narrow in both shuffles.
    """
    salt = F.struct(*sales.columns)
    weekly_features = features.select(*STORE_WEEK_KEY, *CONDITIONS)
    sales_with_size = join_broadcast_or_salted(
        sales, stores.select("store_id", "store_size"), ["store_id"], salt, "left"
    )
    return (
        join_salted(
            sales_with_size,
            weekly_features,
            STORE_WEEK_KEY,
            salt,
            "left",
            keys_of=sales,
        )
        .withColumn("date_id", date_id("store_date"))
        .withColumnRenamed("weekly_sales", "store_weekly_sales")
        .select(*FACT_KEY, *FACT_VALUES)
    )


def fact_current(
    history: DataFrame, dates: DataFrame, store_depts: DataFrame
) -> DataFrame:
    """Join current fact versions to the date and store dimensions.

    Facts without a matching dimension row are dropped. Store type comes from the dimension, so a
    type change applies retroactively; store size comes from the fact.

    The store dimension grows with the number of stores. Once it is too large to broadcast, joining
    on store and department would scatter each store-week across all tasks, so the join key uses
    `department_block` instead. Skewed blocks are salted by week and version. The date dimension is
    bounded by the calendar, so it is always broadcast.
    """
    block = department_block().alias("block")
    departments = F.collect_set("dept_id").alias("departments")
    blocks = store_depts.groupBy("store_id", block, "store_type").agg(departments)
    current = current_versions(history).select("*", block)
    return (
        join_broadcast_or_salted(
            current, blocks, ["store_id", "block"], F.struct("date_id", START)
        )
        .filter(F.array_contains("departments", F.col("dept_id")))
        .join(
            F.broadcast(dates.select("date_id", "store_date", "isholiday")), "date_id"
        )
        .select(
            *FACT_KEY,
            "store_date",
            *calendar_columns("store_date"),
            "isholiday",
            "store_type",
            *FACT_VALUES,
        )
    )


def store_week(facts: DataFrame) -> DataFrame:
    """Aggregate current facts by store and week, summing sales and taking the max of other values.

    Using the max keeps the result deterministic when departments have conflicting values. The max
    of a string column requires a sort-based aggregation, so the first pass includes `WEEK_LABELS`
    in the grouping key. The second pass is skipped if those columns are absent.
    """

    def aggregate(
        df: DataFrame, keys: Sequence[str], label_cols: Sequence[str] = ()
    ) -> DataFrame:
        max_aggs = [
            F.max(name).alias(name)
            for name in (*label_cols, "store_size", *feature_cols)
        ]
        return df.groupBy(*keys).agg(
            F.sum("weekly_sales").alias("weekly_sales"), *max_aggs
        )

    feature_cols = ("temperature", "fuel_price", "cpi", "unemployment", *MARKDOWNS)
    label_cols = [name for name in WEEK_LABELS if name in facts.columns]
    renames = {"store_weekly_sales": "weekly_sales", "store_temperature": "temperature"}
    weeks = aggregate(facts.withColumnsRenamed(renames), [*STORE_WEEK_KEY, *label_cols])
    if label_cols:
        weeks = aggregate(weeks, STORE_WEEK_KEY, label_cols)
    sales = F.col("weekly_sales").cast(MONEY_TOTAL)
    calendar = calendar_columns("store_date")
    return weeks.select(
        *STORE_WEEK_KEY, *calendar, *label_cols, "store_size", sales, *feature_cols
    )


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under the given names."""
    with _VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)


def query_views(
    spark: SparkSession, views: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register and query the views under a lock, so other threads cannot replace them midway."""
    with _VIEW_LOCK:
        register_views(views)
        return spark.sql(statement)


@dataclass(frozen=True)
class Mart:
    """The three stored tables of the star schema."""

    date_dim: DataFrame
    store_dim: DataFrame
    fact_history: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Mart":
        """Read the mart tables from `data_dir`."""
        return cls(
            *(scan_source(spark, data_dir, f"mart_{name}") for name in MART_TABLES)
        )

    def fact_current(self) -> DataFrame:
        """Return current facts joined to their dimensions."""
        return fact_current(self.fact_history, self.date_dim, self.store_dim)

    def store_week(self) -> DataFrame:
        """Return current facts aggregated by store and week."""
        return store_week(self.fact_current())

    def views(self) -> dict[str, DataFrame]:
        """Return the tables and both reporting views keyed by SQL view name."""
        facts = self.fact_current()
        tables = {name: getattr(self, name) for name in MART_TABLES}
        return {**tables, "fact_current": facts, "store_week": store_week(facts)}


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current facts from the mart in `data_dir`."""
    return Mart.read(spark, data_dir).fact_current()


def read_facts_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current facts partitioned by store-department pair, so per-pair steps share one shuffle.

    That shuffle precedes any aggregation, so it is skipped if a pair is too large for one task.
    """
    mart = Mart.read(spark, data_dir)
    facts = mart.fact_current()
    if groups_fit_tasks(current_versions(mart.fact_history), *PAIR_KEY):
        return partition_by(facts, *PAIR_KEY)
    return repartition_large_splits(facts, *FACT_KEY, "store_weekly_sales")


def read_store_weeks(
    spark: SparkSession, data_dir: str, labels: bool = True
) -> DataFrame:
    """Read the mart's store-week view. `labels=False` omits `WEEK_LABELS` and saves a shuffle."""
    facts = read_facts(spark, data_dir)
    return store_week(facts if labels else facts.drop(*WEEK_LABELS))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact history from `data_dir`, for jobs that do not need the dimensions."""
    return scan_source(spark, data_dir, "mart_fact_history")
