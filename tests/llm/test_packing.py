import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import SMALL_TASK_SETTINGS
from tests.support import settings as session_settings
from tillbook.llm.packing import assemble_sequences, pack
from tillbook.llm.pieces import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer,
    tokenize_into_pieces,
)
from tillbook.llm.queries import PACKING_TOKENIZER
from tillbook.session import create_literal_df

EDGE_CASE_STRINGS = [*" \n\x1c\x85\xa0", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    return create_literal_df(
        spark, [(length,) for length in lengths], "length long"
    ).repartition(3)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_STRINGS)))
def test_encoder_matches_tokenizers_library(encoder, library_ids, parts):
    assert encoder.encode("".join(parts)).tolist() == library_ids("".join(parts))


def test_assigns_pieces_by_best_fit_decreasing(spark):
    packed_rows = pack(make_pieces_df(spark, [60, 70, 80, 19, 28, 29]), 100).collect()
    sequences = defaultdict(set)
    for row in packed_rows:
        sequences[row.sequence_id].add(row.length)
    assert sorted(map(sorted, sequences.values())) == [[19, 80], [28, 60], [29, 70]]


@pytest.mark.parametrize("shortest, longest", [(1, 256), (20, 130), (1, 1)])
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, shortest, longest):
    rng = random.Random(longest)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)] + [longest] * 1500
    with session_settings(spark, SMALL_TASK_SETTINGS):
        packed_rows = pack(make_pieces_df(spark, lengths), 256).collect()
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    assert count_sequences(packed_rows, 256) <= 1.002 * best_fit_decreasing(
        lengths, 256
    )


def test_document_tokens_round_trip_through_packing(spark, definition, library_ids):
    rows = [(n, generate_text(n, 7 * n, "de")) for n in range(12)] + [
        (12, " a" * 63),
        (13, " a" * 64),
    ]
    packed = pack(tokenize_into_pieces(documents(spark, rows), definition, 64, 2), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {doc_id: [*library_ids(text), 2] for doc_id, text in rows}


def test_tokenizes_edge_case_rows_and_empty_tables(spark, definition, library_ids):
    pieces = tokenize_into_pieces(
        documents(spark, EDGE_CASE_ROWS, clash=True), definition, 1024, 2
    ).collect()
    expected = Counter(
        (doc_id, token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in [*library_ids(text), 2]
    )
    piece_tokens = (
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) for row in pieces
    )
    assert (
        Counter((doc_id, token) for doc_id, tokens in piece_tokens for token in tokens)
        == expected
    )
    assert (
        pack(
            tokenize_into_pieces(documents(spark, []), definition, 1024, 2), 1024
        ).collect()
        == []
    )


def test_pieces_with_invalid_length_get_null_sequence_id_and_offset(spark):
    pieces = with_conflicting_columns(
        make_pieces_df(spark, [None, 0, -1, 11, 5, 5])
    ).withColumn("offset", F.lit(7))
    packed_rows = pack(pieces, 10).collect()
    assert preserves_conflicting_columns(packed_rows)
    assignments = Counter((row.sequence_id, row.offset) for row in packed_rows)
    assert assignments == {(None, None): 4, (0, 0): 1, (0, 5): 1}
