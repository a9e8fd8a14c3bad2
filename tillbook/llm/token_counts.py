"""Exact token counts without materializing tokens, using a parallel scan over a transducer.

Texts are split into short chunks, and all chunks in a block are processed in parallel. Each chunk
produces a state map from every possible entry state to its exit state and emitted token count.
Map composition is associative, so a pointer-jumping scan combines the maps in a number of steps
logarithmic in the length of the longest text (Mytkowicz et al., "Data-Parallel Finite-State
Machines", 2014).
"""

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillbook.llm.tasks import decode_utf8, apply_text_udf
from tillbook.llm.transducer import START_STATE, CountingTransducer, validate_tokenizer
from tillbook.llm.words import code_points, offsets

_CHUNK_SIZE = 48
_STATE_BITS = 32
# A worker's transducer is reset above this limit to bound memory use. Counts are unaffected.
_MAX_TRANSITIONS = 1_000_000


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Return a column with each text's token count, matching the tokenizers library.

    No special tokens are added, and a special token within a text counts as one. Null, empty and
    blank texts count as 0, and long texts are not truncated. The result does not depend on other
    rows or columns. Raises `ValueError` if the tokenizer type cannot be compiled.
    """
    validate_tokenizer(json.loads(tokenizer_json))
    broadcast_json = SparkSession.active().sparkContext.broadcast(tokenizer_json)

    def count_block_tokens(block: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens(_get_transducer(broadcast_json.value), decode_utf8(block))
        )

    return apply_text_udf(count_block_tokens, "long", text)


def count_tokens(transducer: CountingTransducer, texts: Sequence[str]) -> np.ndarray:
    """Return the token count of each text in a block."""
    if len(transducer) > _MAX_TRANSITIONS:
        transducer.forget()
    prepared, special_counts = zip(*map(transducer.prepare, texts))
    # Space padding ends the last word and fills its chunk, so each text begins in the start state.
    padded = [text + " " * (_CHUNK_SIZE - len(text) % _CHUNK_SIZE) for text in prepared]
    bounds = offsets([len(text) // _CHUNK_SIZE for text in padded])
    chunks = code_points("".join(padded)).reshape(-1, _CHUNK_SIZE)
    entries, exits, emitted = _build_state_maps(transducer, chunks)

    # An entry is a (chunk, state) pair. After n steps, `successors` points 2^n chunks ahead.
    sentinel = len(entries)
    ends_text = np.isin(exits >> _STATE_BITS, bounds)
    successors = np.append(
        np.where(ends_text, sentinel, np.searchsorted(entries, exits)), sentinel
    )
    totals = np.append(emitted, 0)
    for _ in range(int(np.diff(bounds).max()).bit_length()):
        totals = totals + totals[successors]
        successors = successors[successors]
    return (
        totals[np.searchsorted(entries, bounds[:-1] << _STATE_BITS | START_STATE)]
        + special_counts
    )


@lru_cache(maxsize=1)
def _get_transducer(tokenizer_json: str) -> CountingTransducer:
    return CountingTransducer(tokenizer_json)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted (chunk, state) entries, their successors and their emitted token counts.

    A space resets any state to the start state, so the tail of a chunk after its first space is
    evaluated only once. The head, up to that space, is evaluated for every possible exit state of
    the previous chunk. Within a word that spans chunks, new states are speculatively propagated
    to subsequent chunks, doubling the lookahead on each iteration.
    """
    num_chunks = len(chunks)
    is_space = chunks == ord(" ")
    has_space = is_space.any(axis=1)
    head_lengths = np.where(has_space, is_space.argmax(axis=1) + 1, _CHUNK_SIZE)
    chunk_ids = np.arange(num_chunks)
    tail_states, tail_counts = _run_transducer(
        transducer,
        chunks,
        np.full(num_chunks, START_STATE),
        chunk_ids * _CHUNK_SIZE + head_lengths,
        _CHUNK_SIZE - head_lengths,
    )
    word_ends = np.minimum.accumulate(np.where(has_space, chunk_ids, num_chunks)[::-1])[
        ::-1
    ]

    state_maps, seen, lookahead = [], set(), 1
    entries = chunk_ids << _STATE_BITS | np.roll(tail_states, 1)
    while len(entries):
        rows, states = np.divmod(entries, 1 << _STATE_BITS)
        states, counts = _run_transducer(
            transducer, chunks, states, rows * _CHUNK_SIZE, head_lengths[rows]
        )
        exits = (rows + 1) << _STATE_BITS | np.where(
            has_space[rows], tail_states[rows], states
        )
        state_maps.append((entries, exits, counts + tail_counts[rows]))
        seen.update(entries[~has_space[rows - 1]].tolist())
        frontier = []
        for entry in np.sort(exits[~has_space[rows]])[::-1].tolist():
            chunks_left = min(
                lookahead, word_ends[entry >> _STATE_BITS] - (entry >> _STATE_BITS) + 1
            )
            for candidate in range(
                entry, entry + (chunks_left << _STATE_BITS), 1 << _STATE_BITS
            ):
                if candidate in seen:
                    break
                seen.add(candidate)
                frontier.append(candidate)
        entries = np.array(frontier, np.int64)
        lookahead = min(2 * lookahead, num_chunks)
    entries, exits, counts = map(np.concatenate, zip(*state_maps))
    order = np.argsort(entries, kind="stable")
    return entries[order], exits[order], counts[order]


def _run_transducer(
    transducer: CountingTransducer,
    chunks: np.ndarray,
    states: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run slices in lockstep, each from its own state, and return final states and token counts."""
    order = np.argsort(lengths.astype(np.uint8), kind="stable")
    states = states[order]
    starts = starts[order]
    counts = np.zeros(len(order), np.int64)
    for step, first_active in enumerate(
        np.searchsorted(lengths[order], range(lengths.max()), "right")
    ):
        codepoints = chunks.take(starts[first_active:] + step)
        states[first_active:], emitted = transducer.step(
            states[first_active:], codepoints
        )
        counts[first_active:] += emitted
    inverse_order = np.argsort(order)
    return states[inverse_order], counts[inverse_order]
