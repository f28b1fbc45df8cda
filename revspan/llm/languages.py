"""Language identification that models each document as a mixture of languages.

Per-language word likelihoods are computed from byte n-grams. Expectation-maximisation (EM) estimates the language
proportions of each document, and a language is selected only if it improves the likelihood by more than a
penalty. Based on Lui et al., "Automatic Detection and Language Identification of Multilingual Documents".
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.llm.batches import (
    BATCH_BYTES,
    Words,
    get_string_buffers,
    lengths_to_offsets,
    rebatch_by_size,
)
from revspan.llm.frames import DOC_ID, TEXT
from revspan.operators.relational import aggregate

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, so the model takes 1 MB per language regardless of training set size.
SLOT_BITS = 18
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# Lower bound on a word's likelihood ratio between two languages, since any word may be a name or a loanword.
MIN_LIKELIHOOD_RATIO = 1e-4
# Words are weighted by length so that shares reflect the amount of text. A word of this many bytes has weight 1.
BYTES_PER_WORD = 7
EM_STEPS = 10
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with each language's log probability for every n-gram hash slot."""

    languages: list[str]
    log_probabilities: np.ndarray


def _extract_letter_bytes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' lower-cased, space-padded letters as bytes, and each word's byte length (0 if no letters)."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(vocabulary.cast(pa.string())), " ", ""
    )
    letters = pc.replace_substring_regex(padded, r" ?[^\pL\pM ][^\pL\pM]*", " ")
    data, offsets = get_string_buffers(
        pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, "")
    )
    return data, np.diff(offsets)


def _hash_ngrams(
    data: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and hash slot of every n-gram."""
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    codes = data.astype(np.uint64)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        within_word = word_indices[: len(codes)] == word_indices[n - 1 :]
        slots = codes[within_word] * _HASH_FACTOR >> (64 - SLOT_BITS)
        yield word_indices[: len(codes)][within_word], slots.view(np.int64)
        codes = codes[:-1] << 8 | data[n:]


def train_language_model(
    documents: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model by counting n-grams per ``lang`` over the full ``text`` of each document.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. More than
    ``max_languages`` distinct labels raise ``ValueError``, which bounds the model size for collect and broadcast.
    """
    labelled = documents.selectExpr(f"{TEXT} AS text", "string(lang) AS lang").filter(
        "lang IS NOT NULL"
    )
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"the documents are labelled with more than {max_languages} languages"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(2**SLOT_BITS, np.int64))
        for batch in rebatch_by_size(batches):
            for label in batch["lang"].unique():
                words = Words.of(batch["text"].filter(pc.equal(batch["lang"], label)))
                word_counts = np.bincount(words.codes)
                slot_counts = counts_by_language[labels.index(label.as_py())]
                for word_indices, slots in _hash_ngrams(
                    *_extract_letter_bytes(words.vocabulary)
                ):
                    np.add.at(slot_counts, slots, word_counts[word_indices])
        for language, n in counts_by_language.items():
            yield pa.record_batch(
                {"cell": np.flatnonzero(n) + (language << SLOT_BITS), "n": n[n > 0]}
            )

    totals = aggregate(
        labelled.mapInArrow(count_ngrams, "cell BIGINT, n BIGINT"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros((len(labels), 2**SLOT_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING / 2**SLOT_BITS
    return LanguageModel(
        [labels[language] for language in observed], np.log(smoothed).astype(np.float32)
    )


@dataclass(frozen=True)
class _Evidence:
    """Per-language word likelihoods and word weights, concatenated across texts, with the word count of each text."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, log_probabilities: np.ndarray) -> "_Evidence":
        words = Words.of(texts)
        data, lengths = _extract_letter_bytes(words.vocabulary)
        log_likelihoods = np.zeros((len(log_probabilities), len(lengths)))
        for word_indices, slots in _hash_ngrams(data, lengths):
            # Each byte is covered by n-grams of every length, so average over the lengths to score the word.
            log_likelihoods += [
                np.bincount(word_indices, row[slots], len(lengths)) / MAX_NGRAM_LENGTH
                for row in log_probabilities
            ]
        ratios = np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)), MIN_LIKELIHOOD_RATIO
        ).astype(np.float32)
        has_letter = lengths[words.codes] > 0
        codes = words.codes[has_letter]
        counts = np.bincount(words.rows()[has_letter], minlength=len(texts))
        return cls(
            ratios.take(codes, axis=1),
            (lengths / BYTES_PER_WORD).astype(np.float32)[codes],
            counts,
        )

    def only(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.counts)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.weights[word_mask],
            self.counts[text_mask],
        )

    def fit(
        self, allowed: np.ndarray, steps: int = EM_STEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return the language shares and log likelihoods."""
        starts = lengths_to_offsets(self.counts)[:-1]
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(steps):
            joint = np.repeat(shares, self.counts, axis=1)
            joint *= self.likelihoods
            marginal = joint.sum(axis=0)
            joint *= self.weights / marginal
            shares = np.add.reduceat(joint, starts, axis=1)
            # Clamp near-zero shares to avoid slow arithmetic on subnormal floats.
            shares = np.maximum(shares / shares.sum(axis=0), 1e-12) * allowed
        return shares, np.add.reduceat(
            self.weights * np.log(marginal), starts, dtype=np.float64
        )


def _estimate_mixtures(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares over all languages (unconstrained) and over its selected languages.

    Languages are added greedily by descending unconstrained share until the gain no longer exceeds the penalty.
    """
    unconstrained, _ = evidence.fit(
        np.ones((len(evidence.likelihoods), len(evidence.counts)), bool)
    )
    ranks = np.argsort(np.argsort(-unconstrained, axis=0, kind="stable"), axis=0)
    selected, best_log_likelihood = evidence.fit(ranks == 0, steps=1)
    active_indices = np.arange(len(evidence.counts))
    for n_languages in range(2, len(unconstrained) + 1):
        shares, log_likelihood = evidence.fit(ranks[:, active_indices] < n_languages)
        improved = log_likelihood - best_log_likelihood > penalty * np.log1p(
            evidence.counts
        )
        if not improved.any():
            break
        active_indices = active_indices[improved]
        evidence = evidence.only(improved)
        best_log_likelihood = log_likelihood[improved]
        selected[:, active_indices] = shares[:, improved]
    return unconstrained, selected


def _predict_batch(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.StructArray:
    labels = pa.array([UNDETERMINED, *languages])
    unconstrained, selected = np.zeros((2, len(texts), len(labels)))
    if languages:
        evidence = _Evidence.of(texts, log_probabilities)
        if (has_words := evidence.counts > 0).any():
            unconstrained[has_words, 1:], selected[has_words, 1:] = (
                shares.T
                for shares in _estimate_mixtures(evidence.only(has_words), penalty)
            )
    order = np.argsort(-selected, axis=1, kind="stable")
    shares = np.take_along_axis(selected, order, axis=1).round(4)
    entries = pa.StructArray.from_arrays(
        [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    mixtures = pa.ListArray.from_arrays(
        lengths_to_offsets((shares > 0).sum(axis=1)), entries
    )
    scores = unconstrained[np.arange(len(texts)), order[:, 0]].round(4)
    return pa.StructArray.from_arrays(
        [labels.take(order[:, 0]), scores, mixtures],
        ["lang_pred", "score", "languages"],
    )


def _build_prediction_column(
    documents: DataFrame, model: LanguageModel, penalty: float
) -> Column:
    languages = model.languages
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    # Memory usage scales with the number of words times the number of languages.
    batch_bytes = BATCH_BYTES * 4 // max(len(languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for batch in rebatch_by_size(
                [pa.record_batch({"text": texts})], size=batch_bytes
            ):
                yield _predict_batch(
                    batch["text"], languages, broadcast_log_probs.value, penalty
                )

    return predict(F.expr(TEXT)).alias("guess")


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, its ``score``, and the selected ``languages`` with shares.

    The score is the primary language's share over all languages, so both uncertainty and multilingual text lower it.
    Each additional language must improve the log likelihood by ``penalty`` times the log of the word count.
    Predictions depend only on the full text, with ties broken alphabetically. Returns one row per input row,
    including duplicates and null ids. The result is ``und`` with score 0 if the text is null or has no letters, or
    if the model has no languages. Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    return documents.select(
        F.expr(DOC_ID), _build_prediction_column(documents, model, penalty)
    ).select("doc_id", "guess.*")


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    penalty: float = 2.0,
) -> DataFrame:
    """Keep rows whose primary language scores at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(rf"{TEXT} RLIKE r'\p{{L}}'")
    predictions = documents.select(
        F.struct("*").alias("row"), _build_prediction_column(documents, model, penalty)
    )
    return predictions.filter(
        f"guess.lang_pred != '{UNDETERMINED}' AND guess.score >= {min_score}"
    ).select("row.*")
