"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return the `documents` columns and drop any others. Long texts are not truncated,
and empty input produces empty output. Nulls in `doc_id`, `source` and `n_chars` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated, find_leaks
from tillbook.llm.language import fit_language_model
from tillbook.llm.near_dedup import NearDuplicateDetector
from tillbook.llm.packing import pack
from tillbook.llm.queries import (
    MIN_REPEAT_BYTES,
    SEQUENCE_TOKENS,
    document_pieces,
    read_table,
)
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.tasks import one_off_job
from tillbook.sources.parquet import write_parquet
from tillbook.sources.scratch import scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an unrecognised language, and fill in missing labels.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If there is
    no labelled text to train the model on, all documents are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return (
        docs.withColumn("found", model.identify("text"))
        .filter(F.col("found.score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", F.coalesce("lang", "found.lang"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    return NearDuplicateDetector().keep_one(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence, and drop documents this leaves empty.

    Null texts are kept as empty strings. Duplicate rows count as one document and are all kept.
    """
    return (
        remove_repeats(docs.select(DOCUMENT_COLUMNS), MIN_REPEAT_BYTES)
        .filter((F.col("kept_text") != "") | (F.size("removed") == 0))
        .withColumns(
            {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows with the same ID are kept or dropped together.
    """
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence ID and an offset.

    A null or empty text yields one piece with only the EOS token. Duplicate rows are each packed.
    """
    return pack(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in `output_dir` or a scratch
    directory, and read back by the next stage.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(), one_off_job(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
