"""A document quality classifier using an SVM with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012): n-gram indicators are scaled by the
log-ratio of their counts in the two classes, and a linear model with hinge loss is fitted on them
by the dual coordinate descent of Hsieh et al. (2008). Features are word and word-shape n-grams. A
shape encodes a word's case, length bucket, trailing separator, and whether it repeats the previous
word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import join_lookup, settle
from tillbook.llm.tasks import (
    Batches,
    decode_utf8,
    sum_over_blocks,
    apply_text_udf,
    encode_utf8,
)
from tillbook.llm.words import (
    Words,
    ngram_hashes,
    offsets,
    offsets_to_run_ids,
    run_starts,
    span_hashes,
    top_bits,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
_SHORT_WORD = 4
_NUM_FOLDS = 4
_MAX_EPOCHS, _TOLERANCE = 60, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: per-feature log-count ratios and weights, plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that `text` has label 1, without truncating long texts.

        Null and empty texts have no features and get the same score. The score depends only on the
        text, so duplicate rows score identically.
        """
        model_broadcast = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda batch: model_broadcast.value._scores(batch), "double", text
        )

    def _scores(self, batch: pa.Array) -> pa.Array:
        features, bounds = extract_ngram_features(decode_utf8(batch))
        values = _scale_features(features, bounds, self.ratios)
        margins = _row_sums(values * self.weights[features], bounds) + self.bias
        return pa.array(_sigmoid(self.slope * margins + self.intercept))


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id`, `text` and `label` for documents whose non-null labels agree on 0 or 1."""
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).cast("int").alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    labelled = join_lookup(
        docs.select("doc_id", "text"),
        settle(consistent_labels),
        "doc_id",
        F.col("text"),
    )
    return labelled.filter(F.col("label").isin(0, 1))


def fit_quality_model(
    examples: DataFrame,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_bytes: int = 20_000_000,
) -> QualityModel:
    """Fit a quality model on `text` and `label`, ignoring rows whose label is not 0 or 1.

    The log-count ratios use all examples. The SVM is fitted on a sample, selected by text hash, of
    at most `max_rows` distinct examples and about `max_bytes` of text. Probabilities are calibrated
    by Platt scaling on out-of-fold margins. If either class is missing, as with empty input, every
    text scores the smoothed prior of label 1.
    """
    examples = examples.filter(F.col("label").isin(0, 1)).select(
        encode_utf8("text").alias("text"), F.col("label").cast("int")
    )
    counts = sum_over_blocks(examples, _count_features, (2, _NUM_FEATURES), np.int64)
    sample = _sample_examples(examples, max_rows, max_bytes)
    labels = sample["label"].to_numpy()
    copies = sample["copies"].to_numpy()
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return QualityModel(
            *np.zeros((2, _NUM_FEATURES), np.float32), 0, 0, np.log(odds)
        )
    feature_lists = sample["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    bounds = offsets(feature_lists.value_lengths().to_numpy())
    rows = np.split(features, bounds[1:-1])
    signs = (2 * labels - 1).tolist()

    def fit(train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        train_counts = counts.copy()
        for i in np.flatnonzero(~train_mask):
            train_counts[labels[i], rows[i]] -= copies[i]
        ratios = log_count_ratios(train_counts)
        values = np.split(_scale_features(features, bounds, ratios), bounds[1:-1])
        train_examples = [
            (rows[i], values[i], signs[i]) for i in np.flatnonzero(train_mask)
        ]
        weights, bias = dual_coordinate_descent(train_examples, _NUM_FEATURES, cost)
        margins = (
            np.array([weights[row] @ value for row, value in zip(rows, values)]) + bias
        )
        return ratios, weights, bias, margins

    folds = np.arange(len(labels)) % _NUM_FOLDS
    oof_margins = sum(
        np.where(folds == fold, fit(folds != fold)[-1], 0) for fold in range(_NUM_FOLDS)
    )
    return QualityModel(*fit(folds >= 0)[:-1], *_calibrate(oof_margins, labels))


def extract_ngram_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array, with per-text offsets."""
    words = Words.of(texts)
    rows = offsets_to_run_ids(words.bounds)
    hashes = words.hashes()
    is_first_word = run_starts(rows)
    separator_ends = np.where(
        np.roll(is_first_word, -1), words.ends, np.roll(words.starts, -1)
    )
    shape_flags = (
        words.points[words.starts] != words.folded[words.starts],
        words.points[words.ends - 1] != words.folded[words.ends - 1],
        words.ends - words.starts <= _SHORT_WORD,
        ~run_starts(hashes) & ~is_first_word,
    )
    shapes = span_hashes(words.points, words.ends, separator_ends)
    for flag in shape_flags:
        shapes = 2 * shapes + flag
    keys = []
    for stream, orders in ((hashes, _WORD_ORDERS), (shapes, _SHAPE_ORDERS)):
        for n in orders:
            ngrams = top_bits(ngram_hashes(stream, n), _FEATURE_BITS)
            start_rows = rows[: len(ngrams)]
            end_rows = rows[n - 1 :]
            keys.append((start_rows << _FEATURE_BITS | ngrams)[start_rows == end_rows])
    sorted_keys = np.sort(np.concatenate(keys))
    distinct = sorted_keys[run_starts(sorted_keys)]
    bounds = np.searchsorted(distinct, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (distinct & (_NUM_FEATURES - 1)).astype(np.int32), bounds


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log-count ratios of class 1 to class 0, smoothed so that unseen features get 0."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = np.log1p(counts * (totals.min() / totals))
    return (positive - negative).astype(np.float32)


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias minimising half their squared norm plus `cost` times the hinge loss.

    Each example is a tuple of feature indices, feature values and a label of +1 or -1.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values, sign = examples[i]
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += sign * step * values
                bias += sign * step
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _count_features(counts: np.ndarray, blocks: Batches) -> None:
    for batch in blocks:
        features, bounds = extract_ngram_features(decode_utf8(batch["text"]))
        labels = batch["label"].to_numpy()[offsets_to_run_ids(bounds)]
        np.add.at(counts.ravel(), labels * _NUM_FEATURES + features, 1)


def _sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a deduplicated sample in hash order, with features and occurrence counts."""
    num_rows, total_bytes = examples.agg(F.count("*"), F.sum(F.length("text"))).first()
    fraction = min(max_rows / max(num_rows, 1), max_bytes / (total_bytes or 1))
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52))

    def featurize(batch: pa.Array) -> pa.Array:
        features, bounds = extract_ngram_features(decode_utf8(batch))
        return pa.ListArray.from_arrays(bounds, features)

    return (
        examples.filter(sample_key < fraction * (1 << 52))
        .groupBy("text", "label")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "draw": sample_key,
                "features": apply_text_udf(featurize, "array<int>", "text"),
            }
        )
        .drop("text")
        .orderBy("draw", "label")
        .limit(max_rows)
        .toArrow()
    )


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), bounds[:-1])
    return sums.astype(np.float64) * (np.diff(bounds) > 0)


def _scale_features(
    features: np.ndarray, bounds: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale the indicators by their log-count ratios and L2-normalize each text's vector."""
    values = ratios[features]
    norms = np.sqrt(_row_sums(values * values, bounds)).astype(np.float32)
    return values / np.repeat(np.maximum(norms, 1e-9), np.diff(bounds))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling using a fixed Hessian bound. The returned slope is always positive."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    step = 4 * np.linalg.pinv(design)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += step @ (targets - _sigmoid(design @ coefficients))
    return tuple(coefficients.tolist()) if coefficients[0] > 0 else (1.0, 0.0)
