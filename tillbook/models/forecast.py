"""Train and backtest a seasonal model of weekly department sales.

The model is multiplicative: each store-department pair's base level is scaled by factors for store
seasonality, department seasonality, department holidays and recent drift. Factors are fitted
sequentially to the residuals of the previous ones. Each fit is a grouped mean and the model is
stored as tables, so training and prediction need only aggregations and joins at any scale.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analytics.series import cells_with_holidays
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.schemas import CELL_KEY, PAIR_KEY
from tillbook.sizing import sized_for
from tillbook.sources.commits import CommitFolder
from tillbook.sources.parquet import read_parquet, write_parquet
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table

HOLDOUT_DAYS = 90
# Clip each week's log deviation from the pair's level to limit the influence of outliers.
MAX_DEVIATION = 1.0
# Half-life of the exponential decay weights used by the drift factor.
DRIFT_HALF_LIFE_DAYS = 90


@dataclass(frozen=True)
class Factor:
    """A multiplicative effect estimated for each value of `keys`.

    The estimate is shrunk towards 1 by `prior_weeks` pseudo-observations with no effect.
    `weighting` is either `even` (uniform) or `recent` (exponential decay).
    """

    name: str
    keys: tuple[str, ...]
    prior_weeks: float
    weighting: str = "even"


FACTORS = (
    Factor("department_season", ("dept_id", "month"), prior_weeks=2),
    Factor("store_season", ("store_id", "month"), prior_weeks=2),
    Factor("department_holiday", ("dept_id", "month", "is_holiday"), prior_weeks=3),
    Factor("drift", PAIR_KEY, prior_weeks=1, weighting="recent"),
)


def train(cells: DataFrame, as_of: date, model_dir: str) -> None:
    """Fit the model to `cells_with_holidays` up to `as_of` and commit it as the latest version."""
    commits = CommitFolder(cells.sparkSession, model_dir)
    commit = commits.begin("model")
    path = commits.path(commit)

    stats = materialize(_seasonal_sums(cells, as_of)).withColumn(
        "explained", F.lit(0.0)
    )
    stats.groupBy(*PAIR_KEY).agg(F.max("level").alias("effect")).write.parquet(
        f"{path}/level"
    )
    for factor in FACTORS:
        weight = F.col(f"{factor.weighting}_weight")
        deviation = F.col(f"{factor.weighting}_sum")
        residual_sum = F.sum(deviation - weight * F.col("explained"))
        effect = (residual_sum / (F.sum(weight) + factor.prior_weeks)).alias("effect")
        effects = write_parquet(
            stats.groupBy(*factor.keys).agg(effect), f"{path}/{factor.name}"
        )
        stats = (
            stats.join(effects, list(factor.keys))
            .withColumn("explained", F.col("explained") + F.col("effect"))
            .drop("effect")
        )
    commits.finish(commit)


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add a `predicted` column using the latest model. Requires `CELL_KEY` and `is_holiday`.

    Unseen store-department pairs fall back to the mean level of the department, then the store,
    then the whole chain.
    """
    tables = _load(df.sparkSession, model_dir)
    levels = tables.pop("level")
    lookups = {
        "pair_level": levels,
        "department_level": levels.groupBy("dept_id").agg(
            F.avg("effect").alias("effect")
        ),
        "store_level": levels.groupBy("store_id").agg(F.avg("effect").alias("effect")),
    }
    log_sales = F.coalesce(*lookups, levels.agg(F.avg("effect")).scalar())
    log_sales += sum(F.coalesce(name, F.lit(0.0)) for name in tables)
    enriched = _with_month(df)
    for name, effects in (lookups | tables).items():
        join_keys = [column for column in effects.columns if column != "effect"]
        enriched = enriched.join(
            prepare_for_skew_join(effects).withColumnRenamed("effect", name),
            join_keys,
            "left",
        )
    return enriched.select(
        *df.columns, F.coalesce(F.exp(log_sales), F.lit(0.0)).alias("predicted")
    )


def backtest(
    facts: DataFrame, output_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate the model on a trailing holdout period, returning `actual` and `predicted` sales.

    Writes `model`, `predictions` and `errors`. The `errors` table compares the model with a naive
    baseline that predicts each store-department pair's mean sales.
    """
    with sized_for(facts):
        return _backtest(
            materialize(cells_with_holidays(facts)), output_dir, holdout_days
        )


def _backtest(cells: DataFrame, output_dir: str, holdout_days: int) -> DataFrame:
    last_date = cells.agg(F.max("store_date")).first()[0] or date.max
    cutoff = last_date - timedelta(days=holdout_days)
    training = cells.filter(F.col("store_date") < cutoff)
    holdout = cells.filter(F.col("store_date") >= cutoff)
    train(training, cutoff, f"{output_dir}/model")

    mean_sales = F.avg(F.col("weekly_sales").cast("double"))
    pair_means = training.groupBy(*PAIR_KEY).agg(mean_sales.alias("pair_mean"))
    baseline = F.coalesce("pair_mean", training.agg(mean_sales).scalar()).alias(
        "baseline"
    )
    predictions = write_table(
        predict(holdout, f"{output_dir}/model")
        .join(pair_means, list(PAIR_KEY), "left")
        .select(
            *CELL_KEY, F.col("weekly_sales").alias("actual"), "predicted", baseline
        ),
        f"{output_dir}/predictions",
    )
    write_table(_compute_error_metrics(predictions), f"{output_dir}/errors")
    return predictions.drop("baseline")


def _seasonal_sums(cells: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the sufficient statistics for fitting the factors, in at most 24 rows per pair."""
    log_sales = F.log("weekly_sales")
    raw_deviation = log_sales - F.col("level")
    deviation = F.greatest(
        F.least(raw_deviation, F.lit(MAX_DEVIATION)), F.lit(-MAX_DEVIATION)
    )
    decay_weight = F.pow(
        0.5, F.datediff(F.lit(as_of), "store_date") / DRIFT_HALF_LIFE_DAYS
    )
    return (
        _with_month(cells)
        .filter(F.col("weekly_sales") > 0)
        .withColumn("level", F.avg(log_sales).over(Window.partitionBy(*PAIR_KEY)))
        .groupBy(*PAIR_KEY, "month", "is_holiday")
        .agg(
            F.max("level").alias("level"),
            F.count("*").alias("even_weight"),
            F.sum(deviation).alias("even_sum"),
            F.sum(decay_weight).alias("recent_weight"),
            F.sum(decay_weight * deviation).alias("recent_sum"),
        )
    )


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    error = F.abs(F.col("forecast") - F.col("actual"))
    return (
        predictions.withColumnRenamed("predicted", "model")
        .unpivot("actual", ["model", "baseline"], "method", "forecast")
        .groupBy("method")
        .agg(
            F.count(error).alias("cells"),
            F.percentile_approx(error, 0.5).alias("median_absolute_error"),
            F.avg(error).alias("mean_absolute_error"),
            F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        )
    )


def _load(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    path = CommitFolder(spark, model_dir).latest_path()
    names = ["level", *(factor.name for factor in FACTORS)]
    return {name: read_parquet(spark, f"{path}/{name}") for name in names}


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.month("store_date"))
