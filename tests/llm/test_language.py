import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.language import MAX_LANGUAGES, fit_language_model
from tillbook.session import create_literal_df

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 300, lang))
        for lang in SYLLABLES
        for seed in range(100, 105)
    ]
    rows += [
        (None, generate_text(1, 900, "de")),
        ("en", None),
        ("xx", "123"),
        ("und", "abc"),
    ]
    return fit_language_model(
        with_conflicting_columns(create_literal_df(spark, rows, LABELLED_SCHEMA))
    )


def identify(spark, model, *texts):
    predictions = documents(spark, list(enumerate(texts))).withColumn(
        "found", model.identify("text")
    )
    return [row.found for row in sorted(predictions.collect())]


def test_held_out_accuracy(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    held_out_docs = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_docs.collect()]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_excludes_held_out_rows_from_training(spark, out):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(40)])
    lang = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'unseen', 'en')")
    docs.withColumn("lang", lang).write.parquet(f"{out}/documents.parquet")
    predictions = queries.document_languages(spark, out).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "en"),
        (False, "en"),
    }


def test_estimates_language_proportions_in_multilingual_documents(spark, model):
    bilingual = f"{generate_text(1, 120, 'en')} {generate_text(2, 280, 'fi')}"
    trilingual = f"{generate_text(3, 200, 'de')} {generate_text(4, 120, 'en')} {generate_text(5, 80, 'fi')}"
    expected = [{"fi": 0.7, "en": 0.3}, {"de": 0.5, "en": 0.3, "fi": 0.2}]
    for prediction, proportions in zip(
        identify(spark, model, bilingual, trilingual), expected
    ):
        assert [component.lang for component in prediction.mixture] == list(proportions)
        assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.03)
        assert prediction.score == pytest.approx(proportions[prediction.lang], abs=0.03)


def test_single_foreign_word_does_not_add_second_language(spark, model):
    [prediction] = identify(spark, model, f"{generate_text(1, 400, 'de')} kassakkuu")
    assert dict(prediction.mixture) == {"de": 1} and prediction.score > 0.95


def test_unknown_script_scores_low(spark, model):
    [prediction] = identify(spark, model, "это просто выдуманный текст для проверки")
    assert prediction.lang in model.languages and prediction.score < 0.1


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("de", "en", "fi")
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (10, "\N{COMBINING ACUTE ACCENT}")], clash=True
    )
    result = docs.withColumn("own", model.identify("text")).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and preserves_conflicting_columns(
        result
    )
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.own.lang in model.languages and 0 <= row.own.score <= 1
        else:
            assert tuple(row.own) == ("und", 0, [])


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model):
    untrained_model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert [
        tuple(prediction) for prediction in identify(spark, untrained_model, "text")
    ] == [("und", 0, [])]
    assert identify(spark, model) == []
    rows = [(str(n), "text") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        fit_language_model(create_literal_df(spark, rows, LABELLED_SCHEMA))
