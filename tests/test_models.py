"""Test fitted models against reference calculations, holdout data and known synthetic effects."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import rows, run_sql
from tillbook.models import forecast, queries
from tillbook.models.markdown_effects import markdown_effects
from tillbook.models.recommend import recommend_departments
from tillbook.models.regression import TERMS, fit_sales_drivers
from tillbook.models.segments import segment_stores
from tillbook.plans.star import read_facts, read_store_weeks
from tillbook.schemas import CELL_KEY, MARKDOWNS, PAIR_KEY
from tillbook.sources.tables import Table
from tillbook.specs import load_specification


def run_specification(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, load_specification(name)).to_pandas()


@pytest.fixture
def as_facts(spark, empty_dir):
    """Return a function that casts test data to the fact schema, with nulls for missing columns."""
    return lambda pdf: spark.createDataFrame(pdf).to(
        read_facts(spark, empty_dir).schema
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_forecast_outperforms_pair_mean_baseline_on_holdout(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    sales = run_specification(data_dir, "cells").astype({"weekly_sales": float})
    is_holdout = sales["store_date"] >= sales["store_date"].max() - timedelta(days=90)
    training = sales[~is_holdout]
    pair_means = (
        training.groupby(list(PAIR_KEY))["weekly_sales"].mean().rename("baseline")
    )
    predictions = queries.forecast_department_sales(spark, data_dir, out).toPandas()
    scored = (
        sales[is_holdout]
        .merge(predictions, on=list(CELL_KEY))
        .join(pair_means, on=list(PAIR_KEY))
    )
    assert len(scored) == len(predictions) == is_holdout.sum()

    baseline = scored["baseline"].fillna(training["weekly_sales"].mean())
    errors = {
        "model": (scored["predicted"] - scored["weekly_sales"]).abs().median(),
        "baseline": (baseline - scored["weekly_sales"]).abs().median(),
    }
    assert errors["model"] <= 0.7 * errors["baseline"]
    saved_errors_df = (
        Table(spark, f"{out}/errors").read().select("method", "median_absolute_error")
    )
    assert dict(saved_errors_df.collect()) == pytest.approx(errors, rel=0.02)


def test_holdout_sales_do_not_leak_into_forecast(spark, odd_dir, tmp_path):
    is_holdout = F.col("store_date") > date(2021, 12, 1)
    facts_df = read_facts(spark, odd_dir).where(
        is_holdout | F.expr("store_id != 1 AND dept_id != 1")
    )
    perturbed_sales = F.col("store_weekly_sales") * F.when(is_holdout, -3).otherwise(1)
    original_predictions, perturbed_predictions = (
        forecast.backtest(df, str(tmp_path / name))
        .orderBy(*CELL_KEY)
        .toPandas()["predicted"]
        for name, df in (
            ("a", facts_df),
            ("b", facts_df.withColumn("store_weekly_sales", perturbed_sales)),
        )
    )
    assert np.isfinite(original_predictions).all() and (original_predictions > 0).all()
    assert np.allclose(original_predictions, perturbed_predictions, rtol=1e-9)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_regression_matches_least_squares_with_store_dummies(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    observations = run_specification(data_dir, "regression_observations")
    design_matrix = np.hstack(
        [observations[list(TERMS)], pd.get_dummies(observations["store_id"])]
    ).astype(float)
    scale = np.linalg.norm(design_matrix, axis=0)
    coefficients = (
        np.linalg.lstsq(design_matrix / scale, observations["log_sales"], rcond=None)[0]
        / scale
    )
    result = queries.sales_driver_regression(spark, data_dir).collect()
    expected = dict(zip(TERMS, coefficients, strict=False))
    assert {row.term: row.coefficient for row in result} == pytest.approx(
        expected, rel=1e-7
    )
    assert {row.observations for row in result} == {len(observations)}


@pytest.mark.parametrize(
    "cpi", ["store_id * 0.1", "3 * fuel_price - temperature + store_id"]
)
def test_collinear_terms_return_null_coefficients(spark, small_dir, cpi):
    store_weeks_df = read_store_weeks(spark, small_dir).withColumn("cpi", F.expr(cpi))
    assert rows(fit_sales_drivers(store_weeks_df), "coefficient") == {(None,): 6}


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_segments_are_compact_and_assign_stores_to_nearest_centroid(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    stores = run_specification(data_dir, "seasonal_profiles")
    result = queries.store_segments(spark, data_dir, out).orderBy("store_id").toPandas()
    assert result[["store_id", "weeks"]].equals(stores[["store_id", "weeks"]])
    assert set(result["segment"]) == {0, 1, 2, 3}

    profiles = np.stack(stores["profile"])
    centroids = np.stack(
        [profiles[result["segment"] == s].mean(axis=0) for s in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(result["distance"], distances.min(axis=1))
    assert (result["distance"] ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_segments = (
        Table(spark, f"{out}/segments").read().orderBy("segment").toPandas()
    )
    assert np.allclose(np.stack(saved_segments["mean_profile"]), centroids)
    assert saved_segments["stores"].tolist() == np.bincount(result["segment"]).tolist()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_get_separate_segments_in_skewed_data(spark, out, distinct):
    profile_value = F.when(F.col("id") < distinct, F.col("id") * 0.01).otherwise(0.0)
    profiles_df = spark.range(500).select(
        F.col("id").alias("store_id"),
        F.lit(1).alias("weeks"),
        F.array_repeat(profile_value, 12).alias("profile"),
    )
    result = segment_stores(profiles_df, out).toPandas()
    assert result["segment"].nunique() == distinct
    assert np.allclose(result["distance"], 0)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_similar_stores_match_brute_force_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stores = run_specification(data_dir, "seasonal_profiles")
    profiles = np.stack(stores["profile"])
    store_ids = stores["store_id"].to_numpy()
    distances = np.linalg.norm(profiles[:, None] - profiles, axis=2)
    result = (
        queries.similar_stores(spark, data_dir)
        .orderBy("store_id", "peer_rank")
        .toPandas()
    )
    assert (
        result["peer_id"].tolist()
        == store_ids[np.argsort(distances)[:, 1:6]].ravel().tolist()
    )
    assert np.allclose(result["distance"], np.sort(distances)[:, 1:6].ravel())


def test_recommends_top_missing_departments_scaled_to_store(as_facts):
    store_factors = {1: 1.0, 2: 2.0, 3: 10.0, 4: 5.0}
    dept_factors = {10: 50.0, 20: 400.0, 30: 100.0, 40: 7.0}
    missing_pairs = {(1, 20), (1, 30), (1, 40), (3, 30)}
    sales_rows = [
        (s, d, store_factors[s] * dept_factors[d])
        for s, d in set(product(store_factors, dept_factors)) - missing_pairs
    ]
    # Add a department carried by only one store, and one that store 3 carries with null sales.
    sales_rows += [(4, 99, 1e6), (3, 30, None)]
    sales_pdf = pd.DataFrame(sales_rows, columns=[*PAIR_KEY, "store_weekly_sales"])
    facts_df = as_facts(sales_pdf.assign(store_date=date(2021, 1, 1)))
    result = (
        recommend_departments(facts_df, n=2)
        .orderBy("store_id", "suggestion_rank")
        .toPandas()
    )
    assert result[[*PAIR_KEY, "carrying_stores"]].values.tolist() == [
        [1, 20, 3],
        [1, 30, 2],
    ]
    assert result["expected_weekly_sales"].tolist() == pytest.approx(
        [400, 100], rel=0.02
    )


def test_recommendations_fall_back_to_store_size_without_shared_departments(as_facts):
    sales_rows = [(s, d, 1000 * s, float(s * d)) for s in (1, 2, 4) for d in (10, 20)]
    columns = [*PAIR_KEY, "store_size", "store_weekly_sales"]
    sales_pdf = pd.DataFrame([*sales_rows, (3, 99, 3000, 1.0)], columns=columns)
    result_df = recommend_departments(
        as_facts(sales_pdf.assign(store_date=date(2021, 1, 1)))
    )
    predicted_sales = {
        (row.store_id, row.dept_id): row.expected_weekly_sales
        for row in result_df.collect()
    }
    assert predicted_sales == pytest.approx({(3, 10): 30, (3, 20): 60})


# The department-median baseline improves with more stores, so the threshold is looser at sf0.1.
@pytest.mark.parametrize("scale, bar", [("sf0.01", 0.8), ("sf0.1", 0.85)])
def test_recommendations_outperform_median_baseline_on_holdout_pairs(
    spark, data_root, scale, bar
):
    facts_df = read_facts(spark, str(data_root / scale))
    is_holdout = F.pmod(F.hash(*PAIR_KEY), F.lit(6)) == 0
    grouped_pairs = facts_df.groupBy(*PAIR_KEY, is_holdout.alias("hidden"))
    actuals = grouped_pairs.agg(
        F.avg("store_weekly_sales").cast("double").alias("actual")
    ).toPandas()
    dept_medians = (
        actuals[~actuals["hidden"]]
        .groupby("dept_id")["actual"]
        .median()
        .rename("typical")
    )
    recommendations = recommend_departments(
        facts_df.where(~is_holdout), n=100
    ).toPandas()
    scored = recommendations.merge(actuals, on=list(PAIR_KEY)).join(
        dept_medians, on="dept_id"
    )
    assert len(scored) > 30 and scored["hidden"].all()

    def mean_absolute_log_error(column: str) -> float:
        return np.abs(np.log(scored[column] / scored["actual"])).mean()

    assert mean_absolute_log_error(
        "expected_weekly_sales"
    ) < bar * mean_absolute_log_error("typical")


@pytest.mark.parametrize("unrecorded", [0.03, 0.5])
def test_recovers_markdown_effects_despite_demand_and_store_size_confounding(
    as_facts, unrecorded
):
    rng = np.random.default_rng(6)
    num_stores = 60
    num_weeks = 40
    true_effects = np.array([0.8, 0.0, -0.3, 0.0, 0.4])
    # Store size and weekly demand are confounders: they increase both markdown spend and sales.
    base_sales = (
        1e5
        * np.outer(
            rng.uniform(0.5, 3, num_stores), rng.uniform(0.9, 1.1, num_weeks)
        ).ravel()
    )
    spend = base_sales[:, None] * rng.uniform(0, 0.03, (len(base_sales), 5))
    sales_pdf = pd.DataFrame(spend, columns=MARKDOWNS).mask(
        rng.random(spend.shape) < unrecorded
    )
    sales_pdf["store_id"] = np.repeat(range(num_stores), num_weeks)
    sales_pdf["store_date"] = [
        date(2021, 1, 1) + timedelta(weeks=w) for w in range(num_weeks)
    ] * num_stores
    sales_pdf["store_weekly_sales"] = (
        base_sales * rng.normal(1, 0.005, len(base_sales)) + spend @ true_effects
    )
    single_store_dept = sales_pdf[sales_pdf["store_id"] == 0].assign(
        dept_id=2, store_weekly_sales=10.0
    )
    facts_df = as_facts(
        pd.concat([sales_pdf.assign(dept_id=1), single_store_dept], ignore_index=True)
    )

    result = markdown_effects(facts_df).orderBy("dept_id", "markdown").toPandas()
    estimates = result[result["dept_id"] == 1]
    single_store_estimates = result[result["dept_id"] == 2]
    assert (estimates["comparisons"] == num_stores * (num_weeks - 1)).all()
    assert (
        estimates["standard_error"]
        .between(0.005, 0.03 if unrecorded < 0.5 else 0.05)
        .all()
    )
    assert (
        np.abs(estimates["sales_per_dollar"] - true_effects)
        < 4 * estimates["standard_error"]
    ).all()
    assert np.allclose(
        estimates["extra_sales"], estimates["spend"] * estimates["sales_per_dollar"]
    )
    assert (
        len(single_store_estimates) == 5
        and single_store_estimates["sales_per_dollar"].isna().all()
    )


@pytest.mark.parametrize(
    "query", [queries.markdown_effect_estimate, queries.recommend_departments]
)
def test_estimates_are_finite_or_null_on_edge_case_data(spark, odd_dir, query):
    values = [
        v
        for row in query(spark, odd_dir).collect()
        for v in row
        if isinstance(v, float)
    ]
    assert values and np.isfinite(values).all()
