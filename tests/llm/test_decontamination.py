from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillbook.llm import decontamination, latent, queries
from tillbook.llm.decontamination import (
    LeakRules,
    common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillbook.llm.latent import Strips, fit_latent_space
from tillbook.session import create_literal_df

BENCHMARK_SCHEMA = "item_id long, text string"


def embed_in_document(passage, seed):
    return f"{generate_text(5000 + seed, 40 + seed % 37)} {passage} {generate_text(9000 + seed, 50)}"


def find_leak_pairs(spark, texts, items, schema=BENCHMARK_SCHEMA, **options):
    docs = documents(spark, list(enumerate(texts)))
    leaks = find_leaks(docs, create_literal_df(spark, items, schema), **options)
    return {(row.doc_id, row.item_id) for row in leaks.collect()}


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 4), min_size=1, max_size=9)] * 2)
def test_common_subsequence_has_maximum_weight(left, right):
    @cache
    def max_weight(i, j):
        if i == len(left) or j == len(right):
            return 0
        match_weight = left[i] + max_weight(i + 1, j + 1) if left[i] == right[j] else 0
        return max(match_weight, max_weight(i + 1, j), max_weight(i, j + 1))

    assert common_subsequence(np.equal.outer(left, right), np.array(left))[
        0
    ] == max_weight(0, 0)


def test_randomised_svd_approximates_top_singular_values(spark):
    texts = [generate_text(seed, 160, lang) for lang in SYLLABLES for seed in range(12)]
    space = fit_latent_space(
        documents(spark, list(enumerate(texts))), rank=48, power_iterations=2
    )
    terms = Strips.of(texts).terms
    unique_terms, columns = np.unique(terms, return_inverse=True)
    matrix = np.zeros((len(terms), len(unique_terms)))
    matrix[np.arange(len(terms))[:, None], columns] = space.idf[terms]
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert space.singular_values[:3] == pytest.approx(expected[:3], rel=0.01)


def test_fit_scans_input_once_and_computes_idf_over_all_strips(spark):
    texts = [generate_text(seed, 700 * seed) for seed in range(6)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, list(enumerate(texts)))
    space = fit_latent_space(
        docs.mapInArrow(count_rows, docs.schema), rank=8, power_iterations=1
    )
    assert rows_read.value == len(texts)
    terms = Strips.of(texts).terms
    frequencies = np.bincount(terms.ravel(), minlength=len(space.idf))[:-1]
    assert np.allclose(space.idf[:-1], 1 + np.log((len(terms) + 1) / (frequencies + 1)))


def test_sketch_reads_one_vector_per_term_occurrence(monkeypatch):
    terms = Strips.of(
        [f"always {generate_text(seed, 11)} only{seed}" for seed in range(1000)]
    ).terms
    table = (
        np.random.default_rng(1)
        .integers(-9, 9, (latent._PADDING_TERM + 1, 5))
        .astype(np.float32)
    )
    expected, total = np.zeros((2, *table.shape), np.float32)
    np.add.at(expected, terms, table[terms].sum(axis=1, keepdims=True))
    vectors = latent._sum_rows(table, terms)
    read_counts = []
    latent._add_transposed(total, terms, vectors)
    assert np.array_equal(total[:-1], expected[:-1])

    def sum_rows_spy(rows, indices):
        read_counts.append(indices.size)
        return rows[indices].sum(axis=1)

    monkeypatch.setattr(latent, "_sum_rows", sum_rows_spy)
    latent._add_transposed(total, terms, vectors)
    assert sum(read_counts) == np.count_nonzero(terms != latent._PADDING_TERM)


def test_exact_match_skips_alignment(spark, monkeypatch):
    item = generate_text(1, 40)
    texts = [
        embed_in_document(f"{item} forty two", 1),
        embed_in_document(f"{item} two forty", 2),
        f"{item} forty",
    ]
    space = fit_latent_space(documents(spark, list(enumerate(texts))))
    items = pa.table(
        {"item_id": [7], "text": [item.encode()], "answer": [b"Forty-two"]}
    )
    batch = pa.record_batch(
        {"doc_id": [0, 1, 2], "text": [text.encode() for text in texts]}
    )
    monkeypatch.setattr(
        decontamination, "common_subsequence", lambda *_: pytest.fail("aligned")
    )
    (leaks,) = decontamination._BenchmarkIndex(items, space, LeakRules()).search(
        [batch]
    )
    assert leaks.select(["doc_id", "overlap", "has_answer"]).to_pydict() == {
        "doc_id": [0, 1, 2],
        "overlap": [1.0, 1.0, 1.0],
        "has_answer": [True, False, False],
    }


@pytest.mark.parametrize("block_bytes", [4_000_000, 8_000])
def test_detects_full_items_at_any_offset_without_false_positives(spark, block_bytes):
    items = [(n, generate_text(n, 8 + n)) for n in range(60)]
    texts = [embed_in_document(text.upper().replace(" ", ", "), n) for n, text in items]
    texts += [generate_text(700 + n, 300) for n in range(100)]
    assert find_leak_pairs(spark, texts, items, block_bytes=block_bytes) == {
        (n, n) for n in range(60)
    }


def test_detects_reworded_and_partial_items(spark):
    items = [(n, generate_text(n, 44)) for n in range(100)]
    reworded = [
        embed_in_document(replace_words(text, range(0, 44, 4)), n) for n, text in items
    ]
    partial = [
        embed_in_document(" ".join(text.split()[11:33]), 100 + n) for n, text in items
    ]
    pairs = find_leak_pairs(spark, reworded + partial, items)
    assert pairs <= {(doc_id, doc_id % 100) for doc_id in range(200)}
    assert (
        sum(doc_id < 100 for doc_id, _ in pairs) >= 95
        and sum(doc_id >= 100 for doc_id, _ in pairs) >= 95
    )


def test_detects_excerpt_of_very_long_item(spark):
    item = generate_text(1, 20_000)
    excerpt = replace_words(" ".join(item.split()[9_000:9_300]), range(0, 300, 9))
    assert find_leak_pairs(
        spark, [embed_in_document(excerpt, 1), generate_text(2, 2_000)], [(7, item)]
    ) == {(0, 7)}


def test_flags_loose_paraphrase_only_with_answer_and_ignores_shuffled_words(spark):
    words = generate_text(1, 32).split()
    reordered = " ".join(words[16:26] + words[:8] + words[26:] + words[8:16])
    texts = [f"{reordered} forty two", reordered, " ".join(sorted(words)), "forty two"]
    items = [(7, " ".join(words), "Forty-two")]
    assert find_leak_pairs(
        spark, texts, items, f"{BENCHMARK_SCHEMA}, solution string", answer="solution"
    ) == {(0, 7)}


def test_contamination_flags_match_substring_search_on_sample_data(spark, medium_dir):
    def read_normalised_texts(table):
        rows = queries.read_table(spark, medium_dir, table).collect()
        return {row[0]: " ".join(split_words(row.text)) for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalised_texts("documents").items()
    }
    actual = queries.contaminated_documents(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(actual.collect()) == expected and any(expected.values())


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clash=True)
    items = [
        (1, None),
        (2, ""),
        (3, "th"),
        (None, generate_text(7, 60)),
        *[(4, generate_text(6, 60))] * 2,
    ]
    leaks = find_leaks(
        docs,
        with_conflicting_columns(create_literal_df(spark, items, BENCHMARK_SCHEMA)),
    )
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {
        (None, None),
        (5, 4),
    }
    flags = flag_contaminated(docs, leaks).collect()
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert all(row.contaminated == (row.doc_id in (5, None)) for row in flags)
    clean_rows = drop_contaminated(docs, leaks).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 5 and preserves_conflicting_columns(
        clean_rows
    )


def test_handles_empty_tables(spark):
    assert find_leak_pairs(spark, [], []) == set()
    assert (
        find_leak_pairs(spark, [generate_text(1, 30)], [])
        == find_leak_pairs(spark, [], [(1, generate_text(1, 30))])
        == set()
    )
