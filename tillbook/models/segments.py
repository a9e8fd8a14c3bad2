"""Build seasonal sales profiles and cluster stores into segments with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide
from tillbook.functions.vectors import distance
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table

MONTHS = range(1, 13)
SEGMENTS = 4
# k-means converges to a local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)


def seasonal_profiles(store_weeks: DataFrame) -> DataFrame:
    """Compute each store's `profile`: mean weekly sales per month divided by its overall mean.

    Normalizing makes stores of different sizes comparable. Months without data default to 1.
    Stores whose mean is not positive are excluded.
    """
    sales = F.col("weekly_sales")

    def mean(amount: Column) -> Column:
        return safe_divide(F.sum(amount), F.count(amount))

    ratios = [
        safe_divide(mean(F.when(F.col("sales_month") == m, sales)), mean(sales))
        for m in MONTHS
    ]
    return (
        store_weeks.groupBy("store_id")
        .agg(
            F.count(sales).alias("weeks"),
            F.array(*(F.coalesce(ratio, F.lit(1.0)) for ratio in ratios)).alias(
                "profile"
            ),
            F.sum(sales).alias("total"),
        )
        .filter(F.col("total") > 0)
        .drop("total")
    )


def segment_stores(
    profiles: DataFrame, output_dir: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each store a `segment` and compute its `distance` from the segment centroid.

    Segments are numbered by peak month to keep IDs stable across refits. Centroids and segment
    sizes are written to `<output_dir>/segments`.
    """
    assigned = _cluster(materialize(profiles), num_segments)
    mean_profile = F.array(*(F.avg(F.element_at("profile", month)) for month in MONTHS))
    summary = assigned.groupBy("segment").agg(
        F.count("*").alias("stores"), mean_profile.alias("mean_profile")
    )
    centroids = write_table(summary, f"{output_dir}/segments")
    return assigned.join(F.broadcast(centroids), "segment").select(
        "store_id",
        "weeks",
        "segment",
        distance("profile", "mean_profile").alias("distance"),
    )


def _cluster(profiles: DataFrame, num_segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    features = profiles.withColumn("features", array_to_vector("profile"))
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=s, maxIter=100, tol=1e-6).fit, features)
        for s in SEEDS
    ]
    best_model = min(
        run_in_parallel(profiles.sparkSession, *fit_jobs), key=_model_selection_key
    )
    peaks = [
        (centroid.argmax(), centroid.max(), i)
        for i, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_ids = [sorted(peaks).index(peak) for peak in peaks]
    return best_model.transform(features).withColumn(
        "segment", F.get(F.lit(segment_ids), "prediction")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return -len(model.clusterCenters()), model.summary.trainingCost
