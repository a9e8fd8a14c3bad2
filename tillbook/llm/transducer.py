"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state consists of the pre-tokenizer mode and the part of the current word whose tokens are still
pending. A transition consumes one character and outputs the number of tokens it finalizes. BPE
needs only bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so
the state space is finite. It is too large to enumerate, so transitions are compiled lazily.
"""

import json
import re
from enum import IntEnum
from functools import cache, lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

from tillbook.llm.words import GOLDEN_RATIO_64, top_bits

START_STATE = 0

# The normalization and pre-tokenization rules of supported tokenizers.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTRACTION_PREFIXES = {word[:2] for word in _CONTRACTIONS if len(word) > 2}
# Text containing only Latin-1 characters is always in NFC, so it can skip normalization.
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xff]")
_CODE_POINT_BITS = 21
_COUNT_BITS = 16
_NO_MERGE = 1 << 30
_EMPTY_SLOT = -1


class _Mode(IntEnum):
    """A character class, also used as the pre-tokenizer mode for the current word."""

    SPACE, LETTER, DIGIT, OTHER, APOSTROPHE = range(5)


class CountingTransducer:
    """Counts the tokens the tokenizers library would emit, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        validate_tokenizer(config)
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._beginnings = {
            token[: n + 1] for token in tokens for n in range(len(token))
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Delegate character classification to the library to avoid Unicode version mismatches.
        minimal_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(minimal_config))
        self._classify = cache(self._classify)
        self._cuts = lru_cache(1 << 16)(self._cuts)
        self._close = lru_cache(1 << 16)(self._close)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating previously returned state ids."""
        self._states = [chr(_Mode.SPACE)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = _TransitionTable()

    def __len__(self) -> int:
        """Return the number of compiled transitions."""
        return self._table.size

    def prepare(self, text: str) -> tuple[str, int]:
        """Return NFC text with special tokens replaced by spaces, and the number replaced."""
        text, special_count = self._special.subn(" ", text)
        if not text.isascii() and _NON_LATIN1_PATTERN.search(text):
            text = normalizers.NFC().normalize_str(text)
        return text, special_count

    def step(
        self, states: np.ndarray, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, code point) pair."""
        keys = states << _CODE_POINT_BITS | codepoints
        targets = self._table.get(keys)
        if len(missing := np.flatnonzero(targets == _EMPTY_SLOT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table.put(new_keys, compiled)
            targets[missing] = compiled[inverse]
        return targets >> _COUNT_BITS, targets & ((1 << _COUNT_BITS) - 1)

    def _compile(self, key: int) -> int:
        state_id, codepoint = divmod(key, 1 << _CODE_POINT_BITS)
        state = self._states[state_id]
        mode, pending, total = ord(state[0]), state[1:], 0
        for char_class, symbols in self._classify(codepoint):
            mode, pending, emitted = self._read(mode, pending, char_class, symbols)
            total += emitted
        state = chr(mode) + pending
        if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
            self._states
        ):
            self._states.append(state)
        return state_id << _COUNT_BITS | total

    def _classify(self, codepoint: int) -> list[tuple[_Mode, str]]:
        """Normalize a code point and return each resulting character's class and byte symbols."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        classified = []
        for character in self._library.normalizer.normalize_str(chr(codepoint)):
            if not (words := pre_tokenize(character)):
                classified.append((_Mode.SPACE, ""))
            elif len(pre_tokenize("a" + character)) == 1:
                classified.append((_Mode.LETTER, words[0][0]))
            else:
                joins_punctuation = len(pre_tokenize("!" + character)) == 1
                classified.append(
                    (_Mode.OTHER if joins_punctuation else _Mode.DIGIT, words[0][0])
                )
        return classified

    def _read(
        self, mode: int, pending: str, char_class: _Mode, symbols: str
    ) -> tuple[int, str, int]:
        """Pre-tokenize one character and return the new mode, pending symbols and token count."""
        emitted = 0
        if mode == _Mode.APOSTROPHE:
            if pending + symbols in _CONTRACTIONS:
                return _Mode.SPACE, "", self._close(pending + symbols)
            if symbols and pending + symbols in _CONTRACTION_PREFIXES:
                return mode, pending + symbols, 0
            if pending == "'":
                mode = _Mode.OTHER
            else:
                mode = _Mode.LETTER
                pending = pending[1:]
                emitted = self._close("'")
        if char_class != mode:
            emitted += self._close(pending)
            pending = ""
            if symbols == "'":
                return _Mode.APOSTROPHE, symbols, emitted
        if char_class in (_Mode.SPACE, _Mode.DIGIT):
            return _Mode.SPACE, "", emitted + self._close(symbols)
        pending, finalized = self._settle(pending + symbols)
        return char_class, pending, emitted + finalized

    def _settle(self, pending: str) -> tuple[str, int]:
        """Finalize leading tokens that further input cannot change; return the remainder and count.

        For any continuation, the token containing the last symbol must start at a position where
        the remaining symbols are a prefix of a vocabulary token. Symbols before that position are
        merged independently. A token boundary shared by all such cases is final.
        """
        common_boundaries = -1
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                common_boundaries &= self._cuts(pending[:start])
                if common_boundaries == 1:
                    break
        return (
            pending[common_boundaries.bit_length() - 1 :],
            common_boundaries.bit_count() - 1,
        )

    def _cuts(self, symbols: str) -> int:
        """Return a bitmask of the token boundaries in an incomplete word, including both ends."""
        boundaries, end = 1, 0
        for token in self._merge(list(symbols)):
            end += len(token)
            boundaries |= 1 << end
        return boundaries

    def _close(self, symbols: str) -> int:
        """Return the token count of `symbols`, treating them as the end of a word."""
        return (
            len(self._merge([*symbols[:-1], symbols[-1] + self._word_end]))
            if symbols
            else 0
        )

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), _NO_MERGE)
        return tokens


def validate_tokenizer(config: dict) -> None:
    """Raise `ValueError` unless `config` is lowercasing byte-level BPE with end-of-word markers."""
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with marked word ends can be compiled"
        )


class _TransitionTable:
    """A linear-probing hash table with vectorized lookups and inserts."""

    def __init__(self):
        self.size = 0
        self._allocate(16)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `_EMPTY_SLOT` if the key is missing."""
        slots = top_bits(keys.view(np.uint64) * GOLDEN_RATIO_64, self._bits)
        entries = self._entries.take(slots, axis=0)
        probing = np.flatnonzero(entries[:, 0] != keys)
        while len(probing := probing[entries[probing, 0] != _EMPTY_SLOT]):
            slots[probing] += 1
            entries[probing] = self._entries.take(slots[probing], axis=0, mode="wrap")
            probing = probing[entries[probing, 0] != keys[probing]]
        return entries[:, 1]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self.size += len(keys)
        rows = np.column_stack([keys, values])
        if 2 * self.size > len(self._entries):
            rows = np.vstack([self._entries[self._entries[:, 0] != _EMPTY_SLOT], rows])
            self._allocate((2 * self.size).bit_length())
        slots = top_bits(rows[:, 0].astype(np.uint64) * GOLDEN_RATIO_64, self._bits)
        while len(rows):
            is_empty = self._entries[slots, 0] == _EMPTY_SLOT
            self._entries[slots[is_empty], 0] = rows[is_empty, 0]
            inserted = self._entries[slots, 0] == rows[:, 0]
            self._entries[slots[inserted], 1] = rows[inserted, 1]
            rows = rows[~inserted]
            slots = (slots[~inserted] + 1) % len(self._entries)

    def _allocate(self, bits: int) -> None:
        self._bits, self._entries = bits, np.full((1 << bits, 2), _EMPTY_SLOT, np.int64)
