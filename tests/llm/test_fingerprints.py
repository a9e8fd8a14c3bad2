import random

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
)
from tillbook.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from tillbook.session import create_literal_df


def quartile_codes(digest):
    high = int(digest[4:68], 16)
    low = int(digest[68:], 16)
    return [2 * (high >> bit & 1) + (low >> bit & 1) for bit in reversed(range(256))]


def reference_distance(left, right):
    fields = slice(0, 2), slice(2, 3), slice(3, 4)
    diffs = [abs(int(left[field], 16) - int(right[field], 16)) for field in fields]
    header_distance = sum(diff and 12 * diff - 11 for diff in diffs)
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(quartile_codes(left), quartile_codes(right))
    )
    return min(header_distance + body_distance, MAX_DISTANCE)


def test_counts_six_triplets_per_window_regardless_of_batching():
    texts = [
        generate_text(1, 50_000).encode(),
        b"",
        b"abc",
        generate_text(2, 30).encode(),
    ]
    batched_counts = bucket_counts(texts)
    assert batched_counts.sum(axis=1).tolist() == [
        6 * (len(text) + 4) for text in texts
    ]
    assert batched_counts.tolist() == [
        bucket_counts([text])[0].tolist() for text in texts
    ]


def test_digest_encodes_quartile_of_each_bucket(spark):
    text = generate_text(1, 300)
    counts = bucket_counts([text.encode()])[0].tolist()
    quartiles = [sorted(counts)[idx] for idx in (63, 127, 191)]
    digest = documents(spark, [(1, text)]).select(fingerprint("text")).first()[0]
    assert quartile_codes(digest) == [
        sum(count > q for q in quartiles) for count in counts
    ]


def test_digest_distance_matches_reference_implementation(spark):
    rng, pairs = random.Random(0), []
    for num_edits in range(0, 200, 5):
        original = rng.choices("0123456789abcdef", k=132)
        edited = list(original)
        for position in rng.choices(range(132), k=num_edits):
            edited[position] = rng.choice("0123456789abcdef")
        pairs.append(("".join(original), "".join(edited)))
    digests = create_literal_df(
        spark, [*pairs, (None, pairs[0][0])], "a string, b string"
    )
    distances = [row[0] for row in digests.select(digest_distance("a", "b")).collect()]
    assert distances == [*(reference_distance(*pair) for pair in pairs), None]
    assert (distances[0], max(distances[:-1])) == (0, MAX_DISTANCE)


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    rows = [
        (
            text := generate_text(n, 200),
            replace_words(text, range(20)),
            generate_text(n + 99, 200),
        )
        for n in range(20)
    ]
    texts = create_literal_df(spark, rows, "own string, changed string, other string")
    digests = texts.select(*(fingerprint(name).alias(name) for name in texts.columns))
    scores = digests.select(
        *(digest_similarity("own", name) for name in texts.columns)
    ).collect()
    assert all(
        identical == 1 > edited > unrelated >= 0
        for identical, edited, unrelated in scores
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    result = (
        documents(spark, EDGE_CASE_ROWS, clash=True)
        .withColumn("own", fingerprint("text"))
        .collect()
    )
    assert len(result) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(result)
    assert {len(row.own) for row in result} == {132}
    texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert len({(row.text or "", row.own) for row in result}) == len(texts)
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
