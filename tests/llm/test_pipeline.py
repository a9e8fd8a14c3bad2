from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.frames import settle
from tillbook.llm.pieces import TOKEN_ID_DTYPE, read_tokenizer
from tillbook.session import create_literal_df

BENCHMARK_ITEM = generate_text(900, 30)


def write_corpus(spark, output_dir, rows):
    docs = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    with_conflicting_columns(create_literal_df(spark, docs, schema)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    items = create_literal_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{output_dir}/benchmark.parquet")


def test_applies_each_stage_and_preserves_clean_documents(spark, out):
    passage = generate_text(800, 60)
    clean_texts = {n: generate_text(n, 150) for n in range(20)} | {
        20: f"{generate_text(20, 80)}.{passage}"
    }
    dirty_texts = {
        30: "12345 678",
        31: "это просто выдуманный текст для проверки",
        32: clean_texts[0],
        33: replace_words(clean_texts[1], [70]),
        34: f"{generate_text(34, 80)}:{passage}",
        35: f"{generate_text(35, 80)} {BENCHMARK_ITEM} {generate_text(36, 80)}",
    }
    rows = [
        (doc_id, text, "en" if doc_id < 15 else None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    write_corpus(spark, out, rows)
    docs, remaining_ids = queries.read_table(spark, out, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, out))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        remaining_ids.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 30").collect())
        )
    assert remaining_ids == [[32, 33, 34, 35], [34, 35], [34, 35], [34]]
    expected = clean_texts | {34: f"{generate_text(34, 80)}:"}
    actual = {row.doc_id: (row.text, row.lang, row.n_chars) for row in docs.collect()}
    assert actual == {
        doc_id: (text, "en", len(text)) for doc_id, text in expected.items()
    }

    tokens_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.STAGES[-1][1](spark, docs, out).collect()):
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "rows, ids", [(EDGE_CASE_ROWS, {5, None, -8, 9, 2**62}), ([], set())]
)
def test_handles_edge_case_rows_and_empty_tables(spark, out, rows, ids):
    write_corpus(spark, out, [(doc_id, text, "en") for doc_id, text in rows])
    assert {row.doc_id for row in corpus_pipeline.run(spark, out).collect()} == ids
