import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tillbook.llm import queries, token_counts
from tillbook.llm.pieces import read_tokenizer
from tillbook.llm.token_counts import count_tokens, token_count
from tillbook.llm.transducer import CountingTransducer

EDGE_CASE_CHARS = [*"'''srevmltd \n!7İΣßé\x1c\x85\xa0", "\N{COMBINING ACUTE ACCENT}"]
EDGE_CASE_CHARS += ["<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def transducer(definition):
    return CountingTransducer(definition)


@pytest.fixture(scope="module")
def library_count(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_on_arbitrary_text(transducer, library_count, texts):
    assert count_tokens(transducer, texts).tolist() == list(map(library_count, texts))


def test_counts_match_reference_on_concatenated_tokens(
    definition, transducer, library_count
):
    rng = random.Random(0)
    tokens = [
        token.removesuffix("</w>") for token in json.loads(definition)["model"]["vocab"]
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(400)]
    assert count_tokens(transducer, texts).tolist() == list(map(library_count, texts))


def test_preserves_state_across_chunks_without_spaces(transducer, library_count):
    texts = [
        "x" + "a" * 50_000,
        "abc" * 20_000,
        "!" * 9_001,
        generate_text(1, 5_000).replace(" ", ""),
    ]
    assert count_tokens(transducer, texts).tolist() == list(map(library_count, texts))


def test_state_cache_eviction_does_not_change_counts(
    transducer, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 10)
    for text in (generate_text(1, 500), generate_text(2, 5, "de")):
        assert count_tokens(transducer, [text]).tolist() == [library_count(text)]
    assert len(transducer) < 100


def test_counts_match_reference_on_sample_documents(spark, small_dir, library_count):
    docs = queries.read_table(spark, small_dir, "documents")
    for row in (
        queries.token_counts(spark, small_dir).join(docs, "doc_id", "right").collect()
    ):
        assert (row.n_bytes, row.n_tokens) == (
            len(row.text.encode()),
            library_count(row.text),
        )
        assert row.over_limit == (row.n_tokens > 2048)


def test_handles_edge_case_rows_and_empty_input(spark, definition, library_count):
    count_col = token_count("text", definition)
    result = (
        documents(spark, EDGE_CASE_ROWS, clash=True)
        .withColumn("tokens", count_col)
        .collect()
    )
    assert len(result) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(result)
    assert all(row.tokens == library_count(row.text) for row in result)
    assert documents(spark, []).select(count_col).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError):
        token_count("text", read_tokenizer(queries.PACKING_TOKENIZER))
