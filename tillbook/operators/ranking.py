"""Ranking, top-N and share of total. Rows rank by value descending, then `tiebreaker` ascending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide
from tillbook.operators.groups import LargeGroups


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreaker: str,
    output_col: str = "rank",
) -> DataFrame:
    """Number all rows of each group from 1, null values last. Groups may be of any size."""
    return LargeGroups(*keys).rank(
        df, [F.desc_nulls_last(value_col), tiebreaker], output_col
    )


def top_n(df: DataFrame, value_col: str, n: int, tiebreaker: str) -> DataFrame:
    """Return the `n` rows with the largest non-null values. Each task emits only its top `n`."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .orderBy(F.desc(value_col), tiebreaker)
        .limit(n)
    )


def flag_top_n(
    df: DataFrame, value_col: str, n: int, tiebreaker: str, output_col: str = "is_top"
) -> DataFrame:
    """Keep all rows and flag the top `n`. `tiebreaker` must uniquely identify a row."""
    top_rows = top_n(df, value_col, n, tiebreaker).select(
        tiebreaker, F.lit(True).alias(output_col)
    )
    return df.join(F.broadcast(top_rows), tiebreaker, "left").fillna(
        {output_col: False}
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    tiebreaker: str,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col), tiebreaker)
    return df.withColumn(output_col, F.row_number().over(window)).filter(
        F.col(output_col) <= n
    )


def share_of_total(
    df: DataFrame, value_col: str, output_col: str = "share"
) -> DataFrame:
    """Add each row's fraction of the grand total, or null if that total is zero."""
    with_total = LargeGroups().totals(df, _total=F.sum(value_col))
    return with_total.withColumn(
        output_col, safe_divide(F.col(value_col), F.col("_total"))
    ).drop("_total")
