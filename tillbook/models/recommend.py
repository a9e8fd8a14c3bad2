"""Recommend new departments for each store and estimate their sales.

Mean weekly sales are modelled as a store effect (`strength`) times a department effect (`appeal`).
The effects are fitted jointly to avoid overrating departments carried only by high-performing
stores. Store effects are shrunk towards a prior based on store size, and department effects are
adjusted by store type. Both adjustments are weighted by sample size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide, sum_or_zero
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.ranking import rank_in_group, top_n_per_group
from tillbook.schemas import PAIR_KEY, STORE_TYPES
from tillbook.sizing import sized_for
from tillbook.sources.scratch import materialize

SUGGESTIONS = 5
# A department unique to one store, such as a marketplace, does not generalize to other stores.
MIN_CARRYING_STORES = 2
ITERATIONS = 3
# Number of pseudo-observations (stores) that shrink each store-type adjustment towards zero.
TYPE_PRIOR_STORES = 10
_OTHER_TYPE = "other"


def recommend_departments(facts: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """Recommend the top `n` departments per store among those it has no fact rows for.

    Returns `suggestion_rank`, `dept_id`, `expected_weekly_sales` and `carrying_stores`, the number
    of stores used in the estimate. A store with no department in common with any other store is
    scored on its size alone.

    Stores of the same type share one department ranking. For a store that carries `c` departments,
    only the top `c + n` candidates in that ranking need to be scored.
    """
    with sized_for(facts):
        pairs = materialize(_pair_levels(facts))
        return materialize(_recommend_departments(pairs, n))


def _recommend_departments(pairs: DataFrame, n: int) -> DataFrame:
    training = materialize(
        _filter_shared_departments(pairs.filter(F.col("level").isNotNull()))
    )
    stores = _fit_store_strengths(pairs, training)
    dept_effects = _estimate_department_appeals(training, stores)
    ranked = rank_in_group(dept_effects, ["peer_type"], "appeal", "dept_id", "place")

    max_rank = F.least(F.col("carried") + n, ranked.agg(F.max("place")).scalar())
    candidates = (
        stores.withColumn("last_place", max_rank)
        .withColumn("place", F.explode(F.sequence(F.lit(1), "last_place")))
        .join(ranked, ["peer_type", "place"])
        .join(pairs, list(PAIR_KEY), "left_anti")
        .withColumn("expected_weekly_sales", F.exp(F.col("strength") + F.col("appeal")))
    )
    return top_n_per_group(candidates, ["store_id"], "appeal", n, "dept_id").select(
        "store_id",
        F.col("rank").alias("suggestion_rank"),
        "dept_id",
        "expected_weekly_sales",
        "carrying_stores",
    )


def _pair_levels(facts: DataFrame) -> DataFrame:
    """Compute each pair's `level`: log mean weekly sales, or null if the mean is not positive."""
    sales_date = F.when(F.isnotnull("store_weekly_sales"), F.col("store_date"))
    mean_sales = safe_divide(F.sum("store_weekly_sales"), F.count_distinct(sales_date))
    return facts.groupBy(*PAIR_KEY, "store_type").agg(
        F.log(mean_sales).alias("level"), F.log(F.max("store_size")).alias("log_size")
    )


def _filter_shared_departments(pairs: DataFrame) -> DataFrame:
    shared_depts = (
        pairs.groupBy("dept_id").count().filter(F.col("count") >= MIN_CARRYING_STORES)
    )
    return pairs.join(shared_depts, "dept_id", "left_semi")


def _fit_store_strengths(pairs: DataFrame, training: DataFrame) -> DataFrame:
    """Fit `level = strength + appeal` by alternating least squares."""
    store_effects = training.groupBy("store_id").agg(F.avg("level").alias("strength"))
    for _ in range(ITERATIONS):
        by_department = training.join(
            prepare_for_skew_join(store_effects), "store_id"
        ).groupBy("dept_id")
        dept_effects = by_department.agg(
            F.avg(_level_residual("strength")).alias("appeal")
        )
        by_store = training.join(
            prepare_for_skew_join(dept_effects), "dept_id"
        ).groupBy("store_id")
        store_effects = by_store.agg(F.avg(_level_residual("appeal")).alias("strength"))
    known_type = F.max(
        F.when(F.col("store_type").isin(*STORE_TYPES), F.col("store_type"))
    )
    peer_type = F.coalesce(known_type, F.lit(_OTHER_TYPE)).alias("peer_type")
    stores = pairs.groupBy("store_id").agg(
        peer_type, F.count("*").alias("carried"), F.max("log_size").alias("log_size")
    )
    residual = _level_residual("appeal")
    store_stats = by_store.agg(
        F.avg(residual).alias("strength"),
        F.var_samp(residual).alias("noise"),
        F.count("*").alias("pairs"),
    )
    return _shrink_to_size_prior(
        materialize(stores.join(store_stats, "store_id", "left"))
    )


def _shrink_to_size_prior(stores: DataFrame) -> DataFrame:
    """Shrink store effects towards a size-based prior, weighting by variance (empirical Bayes)."""
    fitted = stores.filter(F.isnotnull("strength"))
    slope_expr = F.regr_slope("strength", "log_size")
    moments = F.avg("strength"), F.avg("log_size"), slope_expr, F.avg("noise")
    mean, mean_size, slope, noise_var = (
        value or 0.0 for value in fitted.agg(*moments).first()
    )
    prior_mean = mean + F.coalesce(slope * (F.col("log_size") - mean_size), F.lit(0.0))
    residual = F.col("strength") - prior_mean
    sampling_var = noise_var / F.col("pairs")
    prior_var = max(
        fitted.agg(F.avg(residual**2 - sampling_var)).first()[0] or 0.0, 0.0
    )
    adjustment = F.coalesce(
        residual * F.try_divide(F.lit(prior_var), prior_var + sampling_var), F.lit(0.0)
    )
    return stores.select(
        "store_id", "peer_type", "carried", (prior_mean + adjustment).alias("strength")
    )


def _estimate_department_appeals(training: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the department effect (`appeal`) for each department and `peer_type`."""
    residual = _level_residual("strength")
    overall_mean = F.avg(residual)

    def estimate_appeal(peer_type: str) -> Column:
        type_residual = F.when(F.col("peer_type") == peer_type, residual)
        smoothed_sum = sum_or_zero(type_residual) + TYPE_PRIOR_STORES * overall_mean
        return (smoothed_sum / (F.count(type_residual) + TYPE_PRIOR_STORES)).alias(
            peer_type
        )

    types = [*STORE_TYPES, _OTHER_TYPE]
    return (
        training.join(stores, "store_id")
        .groupBy("dept_id")
        .agg(F.count("*").alias("carrying_stores"), *map(estimate_appeal, types))
        .unpivot(["dept_id", "carrying_stores"], types, "peer_type", "appeal")
    )


def _level_residual(effect_col: str) -> Column:
    return F.col("level") - F.col(effect_col)
