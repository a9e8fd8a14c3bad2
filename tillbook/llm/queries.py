"""Queries that run the corpus operators with production settings on a data directory.

They read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks, flag_contaminated
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.language import fit_language_model
from tillbook.llm.near_dedup import NearDuplicateDetector
from tillbook.llm.packing import pack
from tillbook.llm.pieces import read_tokenizer, tokenize_into_pieces
from tillbook.llm.quality import fit_quality_model, with_labels
from tillbook.llm.sharding import assign_shards
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.tasks import encode_utf8
from tillbook.llm.token_counts import token_count
from tillbook.sources.parquet import read_parquet

NUM_SHARDS = 8
MIN_REPEAT_BYTES = 100
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = encode_utf8("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return assign_shards(
        docs, NUM_SHARDS, group=F.col("digest"), size=F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the retained bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.length(encode_utf8("text")).cast("long")
    return remove_repeats(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, and add a checksum to each piece."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(with_labels(docs, labels, "quality"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.mixture").alias("n_languages"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    tokenizer = read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir)
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
