"""Markdown spend analysis: allocation to departments and sales by spend decile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide, sum_non_null
from tillbook.operators.allocation import allocate
from tillbook.operators.groups import Groups, LargeGroups, apply_by_group_size
from tillbook.schemas import CELL_KEY, MARKDOWNS, MONEY_TOTAL, STORE_WEEK_KEY


def allocate_markdowns(facts: DataFrame) -> DataFrame:
    """Allocate each store-week's markdowns to departments with positive sales, pro rata by sales.

    Unlike the fact table's markdown columns, `allocated` is additive across departments: the rows
    of a store-week sum exactly to its total.
    """
    projected_df = facts.select(*CELL_KEY, "store_weekly_sales", *MARKDOWNS)
    return apply_by_group_size(projected_df, STORE_WEEK_KEY, _allocate_to_departments)


def _allocate_to_departments(facts: DataFrame, store_weeks: Groups) -> DataFrame:
    dept_totals = facts.groupBy(*CELL_KEY).agg(
        F.sum("store_weekly_sales").alias("dept_sales"),
        *(F.max(name).alias(name) for name in MARKDOWNS),
    )
    week_markdowns = {f"week_{name}": F.max(name) for name in MARKDOWNS}
    eligible_df = (
        store_weeks.totals(dept_totals, **week_markdowns)
        .select(*CELL_KEY, "dept_sales", sum_non_null(week_markdowns).alias("spend"))
        .filter(F.col("spend").isNotNull() & (F.col("dept_sales") > 0))
    )
    allocated_df = allocate(
        eligible_df, store_weeks, "spend", "dept_sales", "dept_id", "allocated"
    )
    return allocated_df.select(
        *CELL_KEY, "dept_sales", F.col("allocated").cast(MONEY_TOTAL)
    )


def sales_by_markdown_decile(store_weeks: DataFrame) -> DataFrame:
    """Summarize store-week spend and sales by store type and markdown decile (1 = lowest spend)."""
    spend_df = store_weeks.select(
        "store_type",
        *STORE_WEEK_KEY,
        "weekly_sales",
        sum_non_null(MARKDOWNS).alias("spend"),
    ).dropna(subset=["weekly_sales", "spend"])
    store_type_groups = LargeGroups("store_type")
    ranked_df = store_type_groups.rank(spend_df, ["spend", *STORE_WEEK_KEY], "position")
    decile = F.expr("1 + 10 * (position - 1) DIV type_weeks").cast("int")
    return (
        store_type_groups.totals(ranked_df, type_weeks=F.count("*"))
        .groupBy("store_type", decile.alias("decile"))
        .agg(
            F.count("*").alias("store_weeks"),
            F.min("spend").cast("double").alias("min_spend"),
            F.max("spend").cast("double").alias("max_spend"),
            safe_divide(F.sum("spend"), F.count("*")).alias("avg_spend"),
            safe_divide(F.sum("weekly_sales"), F.count("*")).alias("avg_sales"),
        )
    )
