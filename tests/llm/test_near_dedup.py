import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)
from tillbook.llm.near_dedup import NearDuplicateDetector
from tillbook.llm.probminhash import Shingles, probability_jaccard


def weights_of(text, n=5):
    words = split_words(text)
    counts = Counter(zip(*(words[shift:] for shift in range(n))))
    total = sum(1 + math.log(count) for count in counts.values())
    return Counter(
        {shingle: (1 + math.log(count)) / total for shingle, count in counts.items()}
    )


def reference_similarity(left, right):
    x, y = (
        np.array([weights[shingle] for shingle in left | right])
        for weights in (left, right)
    )
    is_shared = (x > 0) & (y > 0)
    return (
        1 / np.maximum(x / x[is_shared, None], y / y[is_shared, None]).sum(axis=1)
    ).sum()


def reference_classes(texts):
    weights, class_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((class_ids[i], class_ids[j]))
        if min_id != max_id and not weights[i].keys().isdisjoint(weights[j]):
            if reference_similarity(weights[i], weights[j]) >= 0.8 - 1e-9:
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


def compute_class_ids(spark, texts, **options):
    result = NearDuplicateDetector(**options).classes(
        documents(spark, list(enumerate(texts)))
    )
    return [row.class_id for row in sorted(result.collect())]


@pytest.mark.parametrize(
    "one, other",
    [("a a a a b c", "a b b d"), (generate_text(1, 400), generate_text(2, 90))],
)
def test_signature_match_rate_approximates_exact_similarity(one, other):
    x, y = weights_of(one, 1), weights_of(other, 1)
    expected = reference_similarity(x, y)
    shared_weights = [
        np.array([weights[shingle] for shingle in x & y]) for weights in (x, y)
    ]
    assert probability_jaccard(*shared_weights) == pytest.approx(expected)
    signature_x, signature_y = Shingles.of([one, other], 1).signatures(8192)
    assert np.mean(signature_x == signature_y) == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", generate_text(1, 20), generate_text(2, 3000)]
    unbatched = [Shingles.of([text], 5).signatures(160)[0].tolist() for text in texts]
    assert Shingles.of(texts, 5).signatures(160).tolist() == unbatched


@pytest.fixture(scope="module")
def borderline():
    """Return texts with similarities above and below the threshold, and their expected clusters."""
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 80)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 5)), n)
        for n in range(60)
    ]
    texts += [replace_words(text, [60], 99) for text in texts[:30]]
    texts += [f"{passage} {generate_text(100 + n, 3 + n)}" for n in range(40)]
    # Add a transitive chain of near duplicates with dissimilar endpoints, then unrelated texts.
    texts += [
        replace_words(generate_text(3, 120), range(10, 10 * n, 10))
        for n in range(1, 12, 2)
    ]
    texts += [generate_text(200 + n, 50) for n in range(20)]
    rng.shuffle(texts)
    expected = reference_classes(texts)
    assert 30 < len(set(expected)) < 100
    return texts, expected


@pytest.mark.parametrize(
    "options", [{}, {"band_slots": 1, "bands": 12, "tile_shingles": 1500}]
)
def test_clusters_match_all_pairs_comparison(spark, borderline, options):
    texts, expected = borderline
    assert compute_class_ids(spark, texts, **options) == expected


def test_pivot_only_comparison_misses_duplicate_pairs(spark, borderline, monkeypatch):
    texts, expected = borderline
    monkeypatch.setattr(
        NearDuplicateDetector,
        "_hopeful",
        lambda self, members, bodies: members.limit(0),
    )
    assert len(set(compute_class_ids(spark, texts, band_slots=1, bands=12))) > len(
        set(expected)
    )


def test_excerpts_are_not_clustered_with_source_despite_shared_buckets(spark):
    words = generate_text(1, 200).split()
    excerpts = [" ".join(words[start : start + 40]) for start in range(0, 170, 20)]
    texts = [" ".join(words), " ".join(words[:-1]), *excerpts]
    assert compute_class_ids(spark, texts, band_slots=1, bands=4) == [
        0,
        0,
        *range(2, len(texts)),
    ]


def test_similarity_threshold_is_inclusive(spark):
    def generate_unique_words(seed, count):
        return " ".join(f"w{seed}n{n}" for n in range(count))

    texts = [
        generate_unique_words(1, 104),
        generate_unique_words(1, 84),
        generate_unique_words(2, 104),
        generate_unique_words(2, 83),
    ]
    assert compute_class_ids(spark, texts) == [0, 0, 2, 3]


def test_handles_large_clusters_of_exact_and_near_duplicates(spark):
    base_text = generate_text(1, 150)
    texts = [generate_text(2, 50)] * 700 + [
        replace_words(base_text, [n % 150], n) for n in range(700)
    ]
    texts += [generate_text(10 + n, 20) for n in range(700)]
    assert compute_class_ids(spark, texts) == [0] * 700 + [700] * 700 + list(
        range(1400, 2100)
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, generate_text(6, 60).upper()), (10, "12345?")],
        clash=True,
    )
    assignments = Counter(map(tuple, NearDuplicateDetector().classes(docs).collect()))
    self_assignments = [
        (doc_id, doc_id) for doc_id in (1, 3, 4, 5, 5, 5, None, -8, 9, 2**62)
    ]
    assert assignments == Counter(
        [*self_assignments, (2, 1), (None, 1), (None, 5), (10, 4)]
    )
    deduplicated_rows = NearDuplicateDetector().keep_one(docs).collect()
    expected = set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        expected
    )
    assert preserves_conflicting_columns(deduplicated_rows)


def test_handles_empty_tables(spark):
    assert compute_class_ids(spark, []) == []
