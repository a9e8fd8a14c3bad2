"""Fixed-effects regression of weekly store sales on sales drivers."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import parse_holiday_flag, sum_non_null
from tillbook.functions.vectors import cross_products
from tillbook.operators.kernels import invert_moments
from tillbook.schemas import MARKDOWNS
from tillbook.session import create_literal_df

TERMS = ("temperature", "fuel_price", "cpi", "unemployment", "markdown", "holiday")


def fit_sales_drivers(store_weeks: DataFrame) -> DataFrame:
    """Regress log store-week sales on the six `TERMS` by least squares, with store fixed effects.

    Markdowns are in thousands. Coefficients are null if the terms are collinear.

    Demeaning by store absorbs the fixed effects (the within estimator). Window partitions are
    bounded by the number of weeks, and only a 6 x 7 matrix of sums is collected to the driver.
    """
    variables = [*TERMS, "log_sales"]
    observations = (
        store_weeks.filter(F.col("weekly_sales") > 0)
        .withColumns(
            {
                "markdown": sum_non_null(MARKDOWNS) / 1000,
                "holiday": parse_holiday_flag("isholiday"),
                "log_sales": F.log("weekly_sales"),
            }
        )
        .select("store_id", *(F.col(name).cast("double") for name in variables))
        .dropna()
    )
    # Subtract the minimum first so that terms constant within a store become exactly zero.
    store_window = Window.partitionBy("store_id")
    for agg_func in (F.min, F.avg):
        observations = observations.withColumns(
            {
                name: F.col(name) - agg_func(name).over(store_window)
                for name in variables
            }
        )
    count, sums = observations.agg(
        F.count("*"), cross_products(TERMS, variables)
    ).first()

    moments = np.array(sums, dtype=float)
    inverse = invert_moments(moments[:, :-1]) if count else None
    solution = (
        [None] * len(TERMS) if inverse is None else (inverse @ moments[:, -1]).tolist()
    )
    return create_literal_df(
        store_weeks.sparkSession,
        [(term, value, count) for term, value in zip(TERMS, solution, strict=True)],
        "term string, coefficient double, observations bigint",
    )
