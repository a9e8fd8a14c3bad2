"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
import unicodedata
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.tasks import Batches, decode_utf8, map_blocks, encode_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xff]")
# Pre-tokenization always splits at whitespace after a word, so it is safe to chunk long text there.
_TEXT_CHUNK_PATTERN = re.compile(r".{50000,}?\w(?=[ \n])|.+", re.DOTALL)
# Longer chunks could contain character runs that are too long for tiktoken's backtracking regex.
_MAX_TIKTOKEN_CHARS = 200_000
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the driver. `name` may also be an absolute path.
    """
    root = tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")
    return Path(root, name).read_text(encoding="utf-8")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece, with `doc_id`, a zero-based `piece`, `start`, `length` and `ids`.

    Each document is tokenized and terminated with `eos_id`. Only documents longer than `capacity`
    are split: the first piece holds the remainder and the rest are full. `ids` is encoded as
    little-endian uint32. Null or empty text yields just `eos_id`. Rows are processed independently,
    so null and duplicate `doc_id` values pass through; other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoder = _get_encoder(tokenizer_broadcast.value)
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), decode_utf8(batch["text"])
            ):
                ids = np.append(encoder.encode(text), eos_id).astype(TOKEN_ID_DTYPE)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    rows.append(
                        (doc_id, piece, start, end - start, ids[start:end].tobytes())
                    )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return map_blocks(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Encode text to the same ids as the tokenizers library, without adding special tokens.

    A plain byte-level vocabulary is also loaded into tiktoken, which applies the same merges
    several times faster. Encoding falls back to tokenizers where the two could differ: for text
    containing a special token, or a character whose category depends on the Unicode version.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        config = json.loads(tokenizer_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranked = _to_tiktoken_encoding(config)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text`, without truncation."""
        if not self._ranked or any(special in text for special in self._special):
            return self._by_library(text)
        chunks = (
            _TEXT_CHUNK_PATTERN.findall(text)
            if len(text) > _MAX_TIKTOKEN_CHARS
            else [text]
        )
        return np.concatenate([self._by_ranks(chunk) for chunk in chunks])

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_ranks(self, text: str) -> np.ndarray:
        is_stable = text.isascii() or all(
            map(_has_stable_unicode_category, _NON_LATIN1_PATTERN.findall(text))
        )
        if is_stable and len(text) <= _MAX_TIKTOKEN_CHARS:
            return self._ranked.encode_to_numpy(text, disallowed_special=())
        return self._by_library(text)

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


@cache
def _has_stable_unicode_category(character: str) -> bool:
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if config["normalizer"] or not required_settings.items() <= pre_tokenizer.items():
        return None
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return None
    merged_ids = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    if merged_ids != list(range(256, len(model["vocab"]))):
        return None
    # The vocabulary stores visible bytes as themselves and maps the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
