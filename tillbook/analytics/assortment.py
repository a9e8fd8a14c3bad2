"""Assortment analysis: sales contribution by department and store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide, divide_if_positive, sum_or_zero
from tillbook.operators.groups import LargeGroups
from tillbook.operators.ranking import top_n_per_group
from tillbook.schemas import MONEY_TOTAL, PAIR_KEY

# Cumulative sales percentage thresholds for ABC classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

CUBE_DIMENSIONS = ("store_type", "sales_year", "isholiday")


def top_departments_per_store(facts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` departments by sales per store and year, with their share of sales."""
    store_year_key = ["store_id", "sales_year"]
    dept_totals = (
        facts.filter(F.col("store_weekly_sales").isNotNull())
        .groupBy(*store_year_key, "dept_id")
        .agg(F.sum("store_weekly_sales").alias("total_sales"))
    )
    store_totals = dept_totals.groupBy(*store_year_key).agg(
        F.sum("total_sales").alias("store_sales")
    )
    share = divide_if_positive(F.col("total_sales"), F.col("store_sales"))
    return (
        top_n_per_group(
            dept_totals, store_year_key, "total_sales", n, "dept_id", "dept_rank"
        )
        .join(store_totals, store_year_key)
        .select(
            *store_year_key, "dept_rank", "dept_id", "total_sales", share.alias("share")
        )
    )


def assign_abc_classes(facts: DataFrame) -> DataFrame:
    """Rank store-department pairs with positive sales and assign each an ABC class.

    The class is based on the cumulative sales share of all higher-ranked pairs.
    """
    sales = F.col("total_sales")
    cumulative_sales = F.col("so_far")
    grand_total = F.col("chain")
    pair_totals = facts.groupBy(*PAIR_KEY).agg(
        F.sum("store_weekly_sales").alias("total_sales")
    )
    global_group = LargeGroups()
    ranked_df = global_group.running_totals(
        pair_totals.filter(sales > 0),
        [sales.desc(), *PAIR_KEY],
        sales_rank=F.lit(1),
        so_far=sales,
    )
    preceding_sales_x100 = (cumulative_sales - sales) * 100
    abc_class = (
        F.when(preceding_sales_x100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return global_group.totals(ranked_df, chain=F.sum(sales)).select(
        *PAIR_KEY,
        sales,
        "sales_rank",
        safe_divide(cumulative_sales, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def returns_by_department(facts: DataFrame) -> DataFrame:
    """Aggregate gross sales and net returns (negative weekly sales) by department and year."""
    amount = F.col("store_weekly_sales")
    returns, gross_sales = (
        F.when(sign * amount > 0, sign * amount) for sign in (-1, 1)
    )
    return (
        facts.filter(amount.isNotNull())
        .groupBy("dept_id", "sales_year")
        .agg(
            F.count("*").alias("facts"),
            F.count(returns).alias("negative_facts"),
            sum_or_zero(gross_sales).cast(MONEY_TOTAL).alias("gross_sales"),
            sum_or_zero(returns).cast(MONEY_TOTAL).alias("returned"),
        )
        .withColumn("return_rate", safe_divide(F.col("returned"), F.col("gross_sales")))
    )


def sales_cube(store_weeks: DataFrame) -> DataFrame:
    """Build a sales cube over store type, year and holiday flag, with all subtotals.

    Measures are store count, store-week count, total sales and sales per square foot. `rolled_up`
    is the grouping ID, with one bit per rolled-up dimension (4, 2, 1), and distinguishes subtotals
    from null dimension values. The input is pre-aggregated to a few rows per store because the
    cube expands each row into eight grouping sets.
    """
    sales = F.col("weekly_sales")
    size = F.col("store_size")
    has_sales_and_size = sales.isNotNull() & (size > 0)
    store_totals = store_weeks.groupBy(*CUBE_DIMENSIONS, "store_id").agg(
        F.count("*").alias("weeks"),
        F.sum(sales).alias("sales"),
        F.sum(F.when(has_sales_and_size, sales)).alias("sized_sales"),
        F.sum(F.when(has_sales_and_size, size)).alias("area"),
    )
    cube = store_totals.cube(*CUBE_DIMENSIONS).agg(
        F.count_distinct("store_id").alias("stores"),
        F.sum("weeks").alias("store_weeks"),
        F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
        safe_divide(F.sum("sized_sales"), F.sum("area")).alias("sales_per_sqft"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])
