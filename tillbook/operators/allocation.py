"""Allocate monetary amounts pro rata across rows, preserving totals to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import Groups


def allocate(
    df: DataFrame,
    groups: Groups,
    amount_col: str,
    weight_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Allocate each group's `amount_col` across its rows in proportion to a positive `weight_col`.

    Uses the largest-remainder method with exact decimals. Shares are truncated to whole cents, and
    leftover cents go one each to the largest remainders, with ties broken by ascending
    `tiebreak_col`. Negative amounts are allocated by absolute value and keep their sign.
    """
    floored = (
        groups.totals(df, _all_weight=F.sum(weight_col))
        .withColumn("_all_cents", (F.abs(amount_col) * 100).cast("bigint"))
        .withColumn("_claim", F.col("_all_cents") * F.col(weight_col))
        .withColumn("_cents", F.expr("_claim DIV _all_weight"))
        .withColumn("_remainder", F.expr("_claim - _cents * _all_weight"))
        .drop("_claim", "_all_weight")
    )
    ranked = groups.rank(floored, [F.desc("_remainder"), tiebreak_col], "_place")
    gets_extra_cent = F.col("_place") <= F.col("_all_cents") - F.col("_cents_given")
    share = (F.col("_cents") + gets_extra_cent.cast("bigint")).cast(
        "decimal(19,0)"
    ) / 100
    signed_share = (
        F.when(F.col(amount_col) < 0, -share).otherwise(share).cast("decimal(19,2)")
    )
    with_totals = groups.totals(ranked, _cents_given=F.sum("_cents"))
    return with_totals.select(*df.columns, signed_share.alias(output_col))
