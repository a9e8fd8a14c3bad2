"""Language identification with support for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). Each word is drawn from one language, with a likelihood given by its character
n-grams. Expectation-maximisation (EM) estimates a document's language proportions. Languages are
then added greedily by proportion, as long as each improves the likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tasks import (
    Batches,
    slice_by_size,
    decode_utf8,
    sum_over_blocks,
    apply_text_udf,
    encode_utf8,
)
from tillbook.llm.words import Words, character_class, ngram_hashes, offsets, top_bits

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTERS = r"[\p{L}\p{M}]"
_BUCKET_BITS = 17
_SMOOTHING = 0.01
# Each character occurs in one unigram and three trigrams, which are strongly correlated.
_OVERLAP = 3
# Limits how much a single word, such as a name, can reduce a language's likelihood.
_LIKELIHOOD_FLOOR = 1e-4
_EM_ITERATIONS = 6
_PENALTY_PER_WORD = 0.02
_MAX_GATHER_ENTRIES = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams, and a mask of observed ones."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the full text's primary language `lang`, `score` and `mixture`.

        `mixture` lists each selected `lang` with its `share` of the words, sorted by descending
        share and then by name. The score, from 0 to 1, is the product of the primary language's
        share, the posterior of the selected languages, and the fraction of the text's n-grams
        seen in training. The result is `und` with score 0 if the text is null or has no letters,
        or if the model has no languages. It depends only on the text, so duplicate rows get the
        same result.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang string, score double, mixture array<struct<lang: string, share: double>>"
        return apply_text_udf(
            lambda batch: broadcast_model.value._identify(batch), schema, text
        )

    def _identify(self, batch: pa.Array) -> pa.Array:
        texts = decode_utf8(batch)
        words = Words.of(texts, _LETTERS)
        char_starts = offsets([len(text) + 1 for text in texts])[:-1]
        has_letter = np.logical_or.reduceat(
            character_class(r"\p{L}").take(words.points), char_starts
        )
        labels = np.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if self.languages and has_letter.any():
            has_words = np.diff(words.bounds) > 0
            shares[has_words, :-1], scores[has_words] = self._mixtures(
                words, words.bounds[:-1][has_words]
            )
            shares[~has_letter], scores[~has_letter] = 0, 0
        ranking = np.argsort(-shares, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        is_selected = sorted_shares > 0
        fields = [
            pa.array(labels[ranking[is_selected]], pa.string()),
            pa.array(sorted_shares[is_selected]),
        ]
        mixture = pa.ListArray.from_arrays(
            offsets(is_selected.sum(axis=1)),
            pa.StructArray.from_arrays(fields, ["lang", "share"]),
        )
        primary_langs = labels[np.where(is_selected[:, 0], ranking[:, 0], -1)]
        return pa.StructArray.from_arrays(
            [pa.array(primary_langs), pa.array(scores.clip(0, 1)), mixture],
            ["lang", "score", "mixture"],
        )

    def _mixtures(
        self, words: Words, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language proportions and score, given its first word's index."""
        word_loglik, coverage = self._word_evidence(words, text_starts)
        likelihoods = (
            np.exp((word_loglik - word_loglik.max(axis=0)) / _OVERLAP)
            + _LIKELIHOOD_FLOOR
        )
        monolingual_loglik = np.add.reduceat(
            np.log(likelihoods), text_starts, axis=1, dtype=np.float64
        )
        shares = select_languages(likelihoods, text_starts, monolingual_loglik)
        posterior = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        confidence = (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)
        return shares.T, shares.max(axis=0) * confidence * coverage

    def _word_evidence(
        self, words: Words, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per language and each text's n-gram coverage."""
        lengths = words.ends - words.starts
        word_offsets = offsets(lengths)
        word_loglik = np.zeros((len(lengths), len(self.languages)), np.float32)
        seen_counts = []
        for buckets in _ngram_buckets(words):
            seen_counts.append(
                np.add.reduceat(
                    self.seen.take(buckets), word_offsets[text_starts], dtype=int
                )
            )
            for word_slice in slice_by_size(
                lengths, _MAX_GATHER_ENTRIES // len(self.languages)
            ):
                start = word_offsets[word_slice.start]
                end = word_offsets[word_slice.stop]
                log_probs = self.log_probabilities.take(buckets[start:end], axis=0)
                word_loglik[word_slice] += np.add.reduceat(
                    log_probs, word_offsets[word_slice] - start
                )
        letter_counts = np.add.reduceat(lengths, text_starts)
        return (
            np.ascontiguousarray(word_loglik.T),
            np.mean(seen_counts, axis=0) / letter_counts,
        )


def fit_language_model(docs_df: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of every `text` labelled with a `lang`.

    Rows labelled null or `und` are skipped, as are languages whose texts have no letters.
    Duplicate rows are counted each time, other columns are ignored, and empty input produces a
    model with no languages. To bound the model size, raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text")
    ).filter(F.col("lang") != UNDETERMINED)
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def count_ngrams(counts: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            words = Words.of(decode_utf8(batch["text"]), _LETTERS)
            letter_counts = np.diff(offsets(words.ends - words.starts)[words.bounds])
            row_offsets = (
                pc.index_in(batch["lang"], pa.array(labels)).to_numpy() << _BUCKET_BITS
            )
            for buckets in _ngram_buckets(words):
                np.add.at(
                    counts.ravel(), buckets + np.repeat(row_offsets, letter_counts), 1
                )

    counts = sum_over_blocks(
        labelled_df, count_ngrams, (len(labels), 1 << _BUCKET_BITS), np.int64
    )
    languages = tuple(label for label, row in zip(labels, counts) if row.any())
    counts = counts[counts.any(axis=1)]
    ngram_probs = counts / counts.sum(axis=1, keepdims=True)
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    background = (
        ngram_probs.sum(axis=0) / max(len(languages), 1) + 1 / ngram_probs.shape[1]
    )
    log_probs = np.log(ngram_probs + _SMOOTHING * background).T.astype(
        np.float32, order="C"
    )
    return LanguageModel(languages, log_probs, counts.any(axis=0))


def select_languages(
    likelihoods: np.ndarray, text_starts: np.ndarray, monolingual_loglik: np.ndarray
) -> np.ndarray:
    """Greedily select each text's languages and return their proportions (languages by texts).

    `monolingual_loglik` is the log-likelihood of each text under each single language. An
    additional language must improve the log-likelihood by more than the log of the word count
    plus a small per-word penalty. Unselected languages get a proportion of zero.
    """
    word_counts = np.diff(text_starts, append=likelihoods.shape[1])
    penalty = np.log1p(word_counts) + _PENALTY_PER_WORD * word_counts
    initial_shares, _ = estimate_proportions(
        likelihoods, text_starts, np.ones(monolingual_loglik.shape, bool)
    )
    initial_shares[monolingual_loglik.argmax(axis=0), np.arange(len(text_starts))] = (
        np.inf
    )
    ranks = np.argsort(np.argsort(-initial_shares, axis=0, kind="stable"), axis=0)
    shares = (ranks == 0).astype(np.float64)
    best_loglik = monolingual_loglik.max(axis=0)
    is_active = np.ones(len(text_starts), bool)
    for num_languages in range(2, len(monolingual_loglik) + 1):
        active_idx = np.flatnonzero(is_active)
        if not len(active_idx):
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, word_counts), axis=1
        )
        new_shares, loglik = estimate_proportions(
            active_likelihoods,
            offsets(word_counts[active_idx])[:-1],
            ranks[:, active_idx] < num_languages,
        )
        is_active[active_idx] = improved = (
            loglik - best_loglik[active_idx] > penalty[active_idx]
        )
        shares[:, is_active], best_loglik[is_active] = (
            new_shares[:, improved],
            loglik[improved],
        )
    return shares


def estimate_proportions(
    likelihoods: np.ndarray, text_starts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return the proportions and log-likelihood."""
    word_counts = np.diff(text_starts, append=likelihoods.shape[1])
    shares = language_mask / language_mask.sum(axis=0)

    def compute_joint_probs() -> np.ndarray:
        return np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihoods

    for _ in range(_EM_ITERATIONS):
        weights = compute_joint_probs()
        weights /= weights.sum(axis=0)
        shares = np.add.reduceat(weights, text_starts, axis=1) / word_counts
    return shares, np.add.reduceat(
        np.log(compute_joint_probs().sum(axis=0)), text_starts, dtype=np.float64
    )


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each letter's unigram, then of the trigram centred on it."""
    is_letter = words.folded != 0
    yield top_bits(ngram_hashes(words.folded[is_letter], 1), _BUCKET_BITS)
    yield top_bits(ngram_hashes(words.folded, 3)[is_letter[1:-1]], _BUCKET_BITS)
