"""Mart integrity audits and source-to-mart reconciliation. Each returns the violations found."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import all_of, is_constant, sum_or_zero
from tillbook.operators.groups import Groups
from tillbook.operators.joins import union_with_label
from tillbook.operators.scd import END, START, current_versions, is_current
from tillbook.operators.versions import over_versions
from tillbook.plans.star import Mart
from tillbook.schemas import (
    FACT_VALUE_SUPERTYPE,
    CONDITIONS,
    FACT_KEY,
    PAIR_KEY,
    STORE_WEEK_KEY,
)
from tillbook.sources.scratch import materialize


def check_one_current_version(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that have multiple current versions or only closed versions."""
    return (
        history.groupBy(*keys)
        .agg(
            F.count_if(is_current()).alias("current_rows"),
            F.count("*").alias("total_rows"),
        )
        .filter(F.col("current_rows") != 1)
    )


def check_version_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions with a non-positive duration, or a gap or overlap with the next version."""
    end, next_start = F.col(END), F.col("next_start")
    violations = F.array(
        F.when(end <= F.col(START), "not_positive"),
        F.when(end < next_start, "gap").when(end > next_start, "overlap"),
    )

    def with_next_start(versions: DataFrame, groups: Groups) -> DataFrame:
        return groups.lead(versions, START, next_start=F.col(START))

    return (
        over_versions(history.select(*keys, START, END), keys, with_next_start)
        .select(*keys, START, F.explode(violations).alias("problem"), next_start)
        .filter(F.col("problem").isNotNull())
    )


def check_fact_orphans(mart: Mart) -> DataFrame:
    """Return fact versions, closed or current, that lack a store or date dimension row."""
    store_dept_keys = mart.store_dim.select(
        *PAIR_KEY, F.lit(False).alias("missing_pair")
    )
    date_keys = mart.date_dim.select("date_id", F.lit(False).alias("missing_date"))
    return (
        mart.fact_history.join(date_keys, "date_id", "left")
        .join(store_dept_keys, list(PAIR_KEY), "left")
        .fillna(True, ["missing_pair", "missing_date"])
        .filter(F.col("missing_pair") | F.col("missing_date"))
        .select(
            *FACT_KEY,
            START,
            "missing_pair",
            "missing_date",
            is_current().alias("is_current"),
            "store_weekly_sales",
        )
    )


def check_store_week_constants(history: DataFrame) -> DataFrame:
    """Return the store-weeks and columns where current facts conflict, counting null as a value.

    An initial aggregation finds the inconsistent store-weeks. Only their facts are unpivoted to
    count distinct values, which avoids expanding every fact into ten rows.
    """
    keys = ["store_id", "date_id"]
    columns = ["store_size", *CONDITIONS]
    facts = current_versions(history).select(*keys, *columns)
    consistency = facts.groupBy(*keys).agg(
        all_of(map(is_constant, columns)).alias("agreed")
    )
    return (
        facts.join(materialize(consistency.filter(~F.col("agreed"))), keys, "left_semi")
        .select(*keys, *(F.col(name).cast(FACT_VALUE_SUPERTYPE) for name in columns))
        .unpivot(keys, columns, "column_name", "value")
        .distinct()
        .groupBy(*keys, "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def reconcile(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Return store-weeks where staged sales and current facts differ in row count or total sales.

    Both sides are totalled in a single aggregation, so null keys are grouped and compared too.
    """
    sides = {
        "source": sales.select(*STORE_WEEK_KEY, F.col("weekly_sales").alias("amount")),
        "mart": facts.select(
            *STORE_WEEK_KEY, F.col("store_weekly_sales").alias("amount")
        ),
    }
    side_filters = {name: F.col("side") == name for name in sides}
    return (
        union_with_label(sides, "side")
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            *(
                F.count_if(cond).alias(f"{name}_rows")
                for name, cond in side_filters.items()
            ),
            *(
                sum_or_zero(F.when(cond, F.col("amount"))).alias(f"{name}_sales")
                for name, cond in side_filters.items()
            ),
        )
        .filter("source_rows != mart_rows OR source_sales != mart_sales")
    )
