from collections import Counter
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
)
from tillbook.llm.sorted_runs import front_encode, merge
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.suffixes import DuplicateSpans, SuffixScheme

short_byte_strings = st.text("ab\x00", max_size=40).map(str.encode)


def find_repeated_positions(texts, length):
    seen, positions = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                covered[start : start + length] = b"\x01" * length
            seen.add(window)
        positions.append([pos for pos, is_covered in enumerate(covered) if is_covered])
    return positions


def assert_matches_reference(actual_rows, length):
    def document_key(row):
        text = (row.text or "").encode()
        return row.doc_id is None, row.doc_id or 0, crc32(text), text

    sorted_keys = sorted(set(map(document_key, actual_rows)))
    expected = dict(
        zip(
            sorted_keys,
            find_repeated_positions([key[-1] for key in sorted_keys], length),
        )
    )
    for row in actual_rows:
        positions = expected[document_key(row)]
        assert [pos for span in row.removed for pos in range(*span)] == positions
        assert all(
            prev.end < curr.start for prev, curr in zip(row.removed, row.removed[1:])
        )
        assert (
            row.kept_bytes
            == np.delete(
                np.frombuffer(document_key(row)[-1], "u1"), positions
            ).tobytes()
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(short_byte_strings, min_size=1, max_size=6), max_size=11))
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert list(merge([front_encode(sorted(run)) for run in runs])) == list(
        zip(prefix_lengths, sorted_strings)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(short_byte_strings, max_size=6), st.integers(1, 12), st.booleans())
def test_sparse_suffixes_detect_all_duplicate_spans(texts, length, has_hot_keys):
    keys = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    scheme = SuffixScheme(length)
    if has_hot_keys:
        heads = scheme.heads(sum(scheme.suffixes(texts, *keys), []))
        scheme = SuffixScheme(length, frozenset(heads[::3]))
    spans = DuplicateSpans()
    positions = [set() for _ in texts]
    runs = [front_encode(sorted(run)) for run in scheme.suffixes(texts, *keys) if run]
    scheme.find_repeats(merge(runs), spans)
    for doc_id, _, start, end in spans.to_array().tolist():
        positions[doc_id].update(range(start, end))
    assert list(map(sorted, positions)) == find_repeated_positions(texts, length)


@pytest.mark.parametrize("sizes", [{}, {"run_suffixes": 40, "fan_out": 4}])
def test_matches_reference_on_duplicate_documents_passages_and_boilerplate(
    spark, sizes
):
    boilerplate = generate_text(1, 9)
    passage = generate_text(2, 55, "de")
    texts = [
        f"{generate_text(10 + n, 12)} {boilerplate} {generate_text(900 + n, 12)}"
        for n in range(120)
    ]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(n + 50, 5)}"
        for n in range(3, 12)
    ]
    texts += [
        passage,
        passage,
        replace_words(passage, [25]),
        generate_text(3, 30) * 3,
        "ab" * 120,
    ]
    rows = list(enumerate(texts))[::-1]
    result = remove_repeats(documents(spark, rows), **sizes).collect()
    assert len(result) == len(rows)
    assert_matches_reference(result, 100)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "xabcx"),
        (5, "yabcdy"),
        (6, "aaaaaa"),
    ]
    result = (
        remove_repeats(documents(spark, rows), length=4).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in result] == [
        "abcd",
        "efgh",
        "cdef",
        "xabcx",
        "yy",
        "a",
    ]


def test_drops_partial_utf8_character_from_text(spark):
    result_df = remove_repeats(documents(spark, [(1, "abcé"), (2, "abcè!")]), length=4)
    row = result_df.filter("doc_id = 2").first()
    assert (row.kept_bytes, row.kept_text) == ("è!".encode()[1:], "!")


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (None, generate_text(5, 60))]
    result = remove_repeats(documents(spark, rows, clash=True)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert preserves_conflicting_columns(result)
    assert_matches_reference(result, 100)
    assert remove_repeats(documents(spark, [])).collect() == []
