import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    extract_ngram_features,
    log_count_ratios,
    with_labels,
)
from tillbook.session import create_literal_df


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, medium_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and row.quality == label
        ]
        assert held_out_predictions.count(label) >= 0.9 * len(held_out_predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, small_dir, out):
    queries.read_table(spark, small_dir, "documents").write.parquet(
        f"{out}/documents.parquet"
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = queries.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{out}/labels.parquet")
    expected, actual = (
        queries.quality_scores(spark, path).collect() for path in (small_dir, out)
    )
    assert sorted(expected) == sorted(actual)


def test_dual_coordinate_descent_finds_maximum_margin():
    def make_example(feature, value, sign):
        return np.array([feature]), np.array([value], np.float32), sign

    examples = [make_example(0, 2, 1), make_example(0, 5, 1), make_example(1, 2, -1)]
    weights, bias = dual_coordinate_descent(examples, 2, cost=10)
    assert [*weights, bias] == pytest.approx([0.5, -0.5, 0], abs=0.02)
    weights, _ = dual_coordinate_descent(examples[::2], 2, cost=0.01)
    assert weights == pytest.approx([0.02, -0.02])


def test_log_count_ratios_reflect_counts_and_ignore_unseen_features():
    ratios = log_count_ratios(np.array([[9, 0, 10, 0], [0, 9, 10, 0]]))
    assert ratios == pytest.approx([-np.log(10), np.log(10), 0, 0])


def test_features_are_independent_of_batching():
    texts = ["One two two!", "", "two", generate_text(1, 40)]
    features, offsets = extract_ngram_features(texts)
    unbatched = [extract_ngram_features([text])[0].tolist() for text in texts]
    assert [
        doc_features.tolist() for doc_features in np.split(features, offsets[1:-1])
    ] == unbatched


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clash=True)
    label_rows = [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 1),
        (5, 1),
        (None, 1),
        (9, 1),
        (77, 0),
    ]
    labels = with_conflicting_columns(
        create_literal_df(spark, label_rows, "doc_id long, quality int")
    )
    examples = with_labels(docs, labels, "quality")
    assert sorted(row.doc_id for row in examples.collect()) == [1, 2, 5, 5, 5, 9]
    scored_rows = docs.withColumn(
        "score", fit_quality_model(examples).score("text")
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(
        scored_rows
    )
    scores = {row.text: row.score for row in scored_rows}
    assert 0 <= scores[None] == scores[""] < scores[generate_text(5, 60)] <= 1


@pytest.mark.parametrize("rows, prior", [([], 1 / 2), ([(1, "a"), (2, "b")], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, prior):
    model = fit_quality_model(documents(spark, rows).withColumn("label", F.lit(1)))
    score = documents(spark, [(1, "any text")]).select(model.score("text")).first()[0]
    assert score == pytest.approx(prior)
    assert documents(spark, []).select(model.score("text")).collect() == []
