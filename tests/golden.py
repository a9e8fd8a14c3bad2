"""A valid synthetic extract, small enough to calculate every expected report by hand.

It covers an unnormalised store type, a store with no sales, a return, a week with no sales, null
markdowns, both temperature extremes, a shared CPI value and a tie between departments.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tests.support import create_df
from tillbook.operators.scd import scd2_initial, with_audit_columns
from tillbook.plans import star
from tillbook.plans.staging import Extract, stage_table

FIRST_RUN_TIME = datetime(2024, 1, 1)
_ = None

STORES = [(1, "A", 150000), (2, " b ", 90000), (3, "C", 40000)]
SALES = [
    (1, 1, "2010-12-31", "100.00", True),
    (1, 2, "2010-12-31", "-10.00", True),
    (2, 1, "2010-12-31", "50.00", True),
    (1, 1, "2012-10-26", "25000.50", False),
    (1, 2, "2012-10-26", "200.00", False),
    (2, 3, "2012-10-26", "190.00", False),
]
FEATURES = [
    (1, "2010-12-31", "-2.06", "3.0", _, _, _, _, _, "211.4", "7.8", True),
    (2, "2010-12-31", "9.99", "3.1", _, _, _, _, _, "211.4", "8.1", True),
    (1, "2012-10-26", "69.16", "3.5", 500, _, 10, 20, 30, "223.4", "6.5", False),
    (2, "2012-10-26", "110.50", "3.7", 250, _, _, 5, _, "223.0", "6.1", False),
    (1, "2013-05-03", "66.00", "3.4", 1, 2, 3, 4, 5, _, _, False),
]


def extract(
    spark: SparkSession, stores=STORES, sales=SALES, features=FEATURES
) -> Extract:
    """Build the staged extract, optionally overriding any of its tables."""
    tables = {"raw_stores": stores, "raw_sales": sales, "raw_features": features}
    return Extract(
        *(
            stage_table(create_df(spark, name, *records))
            for name, records in tables.items()
        )
    )


def mart(spark: SparkSession, **overrides) -> star.Mart:
    """Build the mart for an initial load of the extract, without writing it."""
    source = extract(spark, **overrides)
    return star.Mart(
        with_audit_columns(
            star.date_dim(source.sales, source.features), FIRST_RUN_TIME
        ),
        with_audit_columns(star.store_dim(source.sales, source.stores), FIRST_RUN_TIME),
        scd2_initial(
            star.fact_source(source.sales, source.features, source.stores),
            FIRST_RUN_TIME,
        ),
    )


def replace_value(
    records: list[tuple], row_idx: int, col_idx: int, value
) -> list[tuple]:
    """Return a copy of `records` with the value at the given row and column replaced."""
    updated_row = (*records[row_idx][:col_idx], value, *records[row_idx][col_idx + 1 :])
    return [*records[:row_idx], updated_row, *records[row_idx + 1 :]]
