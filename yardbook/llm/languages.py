"""Language identification that treats each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). A character n-gram model per language gives the likelihood of each word.
Expectation-maximisation (EM) estimates each document's mixture weights, and a language is added to
the mixture only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yardbook.llm.batches import (
    MAX_CHUNK_BYTES,
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    find_run_starts,
)
from yardbook.llm.documents import (
    get_temp_column_names,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"
NGRAM_ORDER = 4
MIN_SCORE = 0.3

# Log-likelihood gain (in nats) required to add a language, on top of the BIC term of log(word count) / 2.
PENALTY = 12.0

# N-grams are hashed into a 1 MB table per language, which caps the model size at 256 MB.
TABLE_BITS = 18
MAX_LANGUAGES = 256

# Per-character probability for an unknown language, and the pseudo-count weight of the lower-order estimate.
_BASE_PROBABILITY = 1 / 256
_BACKOFF_WEIGHT = 8.0

# Floor on a word's likelihood relative to its best language, since names and loanwords appear in any language.
_MIN_RATIO = 1e-4
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and hashed character n-gram counts, with one row of counts per language."""

    languages: tuple[str, ...]
    counts: np.ndarray


def fit_languages(labelled_docs: DataFrame) -> LanguageModel:
    """Count the n-grams of each full `text` by `lang`. Rows with no label or no letters are ignored."""
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    labels = sorted(
        lang
        for (lang,) in texts.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"a model takes at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                table = sum(
                    _Vocabulary(lang_texts[chunk]).gram_counts()
                    for chunk in iter_chunks(lang_texts)
                )
                slots = np.flatnonzero(table)
                yield pa.record_batch(
                    {
                        "cell": labels.index(lang) << TABLE_BITS | slots,
                        "n": table[slots],
                    }
                )

    counts_df = (
        texts.mapInArrow(count_ngrams, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    sparse_counts = counts_df.select(
        col("cell").cast("int"), col("n").cast("float")
    ).toArrow()
    counts = np.zeros((len(labels), 1 << TABLE_BITS), np.float32)
    counts.reshape(-1)[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        tuple(labels[row] for row in nonzero_rows), counts[nonzero_rows]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `mixture`, computed from the full `text` only and without a shuffle.

    `mixture` lists the selected languages by descending share of words, with `und` for words in an
    unknown language. `lang_pred` is the known language with the largest share, with ties broken by
    name. `score` is that share times the language's posterior probability against the unselected ones.

    Null texts and texts with no letters get `und` and 0, as do all texts if the model is empty. Rows are
    scored independently, regardless of id. Existing output columns are overwritten; others are preserved.
    """
    predictor = _Predictor(docs, model, penalty)
    return with_computed_columns(
        docs, predictor.predict, _PREDICTION_SCHEMA, sanitize_text()
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows where `identify_languages` predicts a known language scoring at least `min_score`.

    Null texts and texts with no letters are dropped. If the model is empty, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    predictor = _Predictor(docs, model, PENALTY)

    def flag_valid(texts: pa.Array) -> Iterator[tuple[bool]]:
        return (
            (lang != UNDETERMINED and score >= min_score,)
            for lang, score, _ in predictor.predict(texts)
        )

    (flag_col,) = get_temp_column_names(docs, "accepted")
    return (
        with_computed_columns(docs, flag_valid, f"{flag_col} boolean", sanitize_text())
        .filter(flag_col)
        .drop(flag_col)
    )


def estimate_shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a (words, languages) likelihood matrix and return the language shares and their log-likelihood."""
    n_words, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * ((1 / n_words / (likelihoods @ shares)) @ likelihoods)
        delta = shares - prev_shares
        if delta @ delta < _TOLERANCE**2:
            break
    return shares, np.log(likelihoods @ shares).sum()


def select_mixture(
    likelihoods: np.ndarray, lang_logliks: np.ndarray, penalty: float
) -> np.ndarray:
    """Choose languages by penalised forward selection and return their shares, with 0 for the rest.

    `lang_logliks` holds the log-likelihood of each language on its own. Starting from the best, candidates
    are tried by descending share in the full mixture, whose likelihood is an upper bound for any subset.
    """
    min_gain = penalty + log(len(likelihoods)) / 2
    selected = [lang_logliks.argmax()]
    shares = 1.0
    loglik = lang_logliks.max()
    full_shares, max_loglik = estimate_shares(likelihoods)
    for candidate in np.argsort(-full_shares, kind="stable"):
        if max_loglik - loglik <= min_gain:
            break
        if candidate not in selected:
            new_shares, new_loglik = estimate_shares(
                likelihoods[:, [*selected, candidate]]
            )
            if new_loglik - loglik > min_gain:
                selected = [*selected, candidate]
                shares = new_shares
                loglik = new_loglik
    mixture = np.zeros(len(lang_logliks))
    mixture[selected] = shares
    return mixture


class _Vocabulary:
    """The distinct words in a batch of texts, stored as a flat array. Words with no letters are excluded.

    `symbols` holds lowercase code points, with a 0 after each run of letters, and `starts` each word's offset in it.
    `uses` holds the vocabulary index of each word occurrence, and `bounds` each text's offsets into `uses`.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        code_points = np.frombuffer(
            np.insert(data, offsets[1:], 0x20).tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        word_ids = np.repeat(
            np.arange(len(encoded.dictionary)),
            pc.utf8_length(encoded.dictionary).to_numpy() + 1,
        )

        char_counts = np.bincount(code_points)
        symbol_map = np.zeros(len(char_counts), np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for code in np.flatnonzero(char_counts).tolist():
            category = unicodedata.category(chr(code))[0]
            symbol_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]) if category in "LM" else 0
            ), category == "L"
        has_letter = np.zeros(len(encoded.dictionary), bool)
        has_letter[word_ids[is_letter[code_points]]] = True

        symbols = symbol_map[code_points]
        keep_mask = ((symbols > 0) | (np.roll(symbols, 1) > 0)) & has_letter[word_ids]
        self.symbols = symbols[keep_mask]
        self.starts = find_run_starts(word_ids[keep_mask])
        occurrences = encoded.indices.to_numpy()
        self.uses = lengths_to_offsets(has_letter)[occurrences[has_letter[occurrences]]]
        self.bounds = lengths_to_offsets(has_letter[occurrences])[
            word_lists.offsets.to_numpy()
        ]

    def slots(self) -> Iterator[np.ndarray]:
        """For each order, yield the hash slot of the n-gram ending at each symbol, within its run of letters."""
        is_run_start = np.roll(self.symbols, 1) == 0
        context = np.uint32(0)
        for order in range(1, NGRAM_ORDER + 1):
            hashes = (context + self.symbols) * np.uint32(0x9E3779B1)
            yield hashes >> (32 - TABLE_BITS)
            context = np.where(
                is_run_start, np.uint32(order << 24), np.roll(hashes ^ hashes >> 15, 1)
            )

    def gram_counts(self) -> np.ndarray:
        word_counts = np.bincount(self.uses, minlength=len(self.starts)).astype(float)
        weights = np.repeat(word_counts, np.diff(self.starts, append=len(self.symbols)))
        return sum(
            np.bincount(slots, weights, 1 << TABLE_BITS) for slots in self.slots()
        ).astype(float)

    def log_likelihoods(self, tables: np.ndarray) -> np.ndarray:
        """Return a (distinct words, languages + 1) log-likelihood matrix; the last column is the unknown language.

        Each order's estimate is smoothed towards the next lower order. Slot 0 counts the ends of letter
        runs, so it also serves as the context count at the start of a run.
        """
        all_slots = [slots.astype(np.intp) for slots in self.slots()]
        is_run_start = np.roll(self.symbols, 1) == 0
        columns = []
        for table in tables:
            prob = np.float32(_BASE_PROBABILITY)
            n_contexts = table.sum() / NGRAM_ORDER
            for slots in all_slots:
                counts = table[slots]
                prob = (np.minimum(counts, n_contexts) + _BACKOFF_WEIGHT * prob) / (
                    n_contexts + _BACKOFF_WEIGHT
                )
                n_contexts = np.where(is_run_start, table[0], np.roll(counts, 1))
            columns.append(np.add.reduceat(np.log(prob), self.starts))
        return np.stack(
            [
                *columns,
                np.diff(self.starts, append=len(self.symbols)) * log(_BASE_PROBABILITY),
            ],
            axis=1,
        )


class _Predictor:
    """Broadcasts a language model and runs predictions in the tasks that process `docs`."""

    def __init__(self, docs: DataFrame, model: LanguageModel, penalty: float):
        self._names = (*model.languages, UNDETERMINED)
        self._tables = docs.sparkSession.sparkContext.broadcast(model.counts)
        self._penalty = penalty

    def predict(self, texts: pa.Array) -> Iterator[tuple]:
        for chunk in iter_chunks(
            texts, MAX_CHUNK_BYTES // max(1, len(self._names) // 16)
        ):
            vocab = _Vocabulary(texts[chunk])
            word_logliks = vocab.log_likelihoods(self._tables.value)
            word_logliks = np.maximum(
                word_logliks - word_logliks.max(axis=1, keepdims=True), log(_MIN_RATIO)
            )
            for start, stop in pairwise(vocab.bounds.tolist()):
                if start == stop or len(self._names) == 1:
                    yield UNDETERMINED, 0.0, []
                else:
                    yield self._judge(word_logliks.take(vocab.uses[start:stop], axis=0))

    def _judge(self, word_logliks: np.ndarray) -> tuple:
        lang_logliks = np.ones(len(word_logliks)) @ word_logliks
        shares = select_mixture(np.exp(word_logliks), lang_logliks, self._penalty)
        top = shares[:-1].argmax() if shares[:-1].any() else lang_logliks[:-1].argmax()
        prob = np.exp(
            lang_logliks[top]
            - np.logaddexp.reduce(lang_logliks[shares == 0], initial=lang_logliks[top])
        )
        mixture = [
            (name, share) for name, share in zip(self._names, shares.tolist()) if share
        ]
        return (
            self._names[top],
            min(1.0, float(shares[top] * prob)),
            sorted(mixture, key=lambda item: -item[1]),
        )
