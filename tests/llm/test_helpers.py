import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, split_words
from tests.support import SMALL_TASK_SETTINGS, settings
from tillbook.llm.frames import with_global_position
from tillbook.llm.tasks import slice_by_size, decode_utf8, sum_over_blocks, encode_utf8
from tillbook.llm.words import Words


def test_word_hashes_are_position_independent():
    texts = [
        "Über-ALLES, über_alles 42",
        "",
        generate_text(1, 250_000, "de"),
        f"{'z' * 700_000} " * 2,
    ]
    words = Words.of(texts)
    expected_words = [split_words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected_words))
    all_words = sum(expected_words, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slices_respect_size_limit_except_for_oversized_items():
    slices = slice_by_size(np.array([4, 6, 1, 30, 0, 10, 1]), 10)
    assert [(s.start, s.stop) for s in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_global_positions_are_consecutive_across_range_partitions(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        result = with_global_position(
            spark.range(1000).repartition(5), F.desc("id")
        ).collect()
    assert dict(result) == {n: 999 - n for n in range(1000)}


def test_sum_over_blocks_includes_all_rows_despite_invalid_utf8(spark):
    def count_characters(acc, blocks):
        for block in blocks:
            np.add.at(acc, list(map(ord, "".join(decode_utf8(block["text"])))), 1)

    # Deliberately append an invalid UTF-8 byte to simulate corrupt input.
    corrupt_text = F.concat(encode_utf8("text"), F.lit(b"\xff")).cast("string")
    docs = documents(spark, [(n, "ab") for n in range(50)]).select(
        encode_utf8(corrupt_text).alias("text")
    )
    counts = sum_over_blocks(docs, count_characters, [1 << 16], np.int64)
    assert {
        chr(code_point): counts[code_point] for code_point in np.flatnonzero(counts)
    } == dict.fromkeys("ab\N{REPLACEMENT CHARACTER}", 50)
