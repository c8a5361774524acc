"""Language identification for documents that may be multilingual.

Each language is a distribution over byte n-grams, which assigns every word a likelihood. Each
document is a mixture whose proportions are estimated by expectation-maximization (EM). Starting
from the most likely language, more are added while the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.frames import select_id_and_text
from hazeline.llm.words import (
    PUNCTUATION_TRANSLATION,
    SLICE_BYTES,
    lengths_to_offsets,
    split_batches,
    split_words,
    text_slices,
)

UNDETERMINED = "und"

# Model size is capped (32 MB), so more languages means fewer hash buckets per language.
_MAX_CELLS = 1 << 23
_MAX_BUCKET_BITS = 18
MAX_LANGUAGES = 1 << 13

_MAX_NGRAM_SIZE = 4

# Interpolation weight of the background n-gram distribution pooled over all languages.
_SMOOTHING = 0.01

# Floor on a word's likelihood relative to its best language, as it may be a name or a loanword.
_LOANWORD_ODDS = 1e-4

# Bytes per word, used to estimate word counts in scripts without spaces.
_WORD_BYTES = 16

_FIRST_SHARE, _EM_STEPS = 0.05, 12

_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": _MIXTURE_TYPE,
    }
)


class LanguageModel(NamedTuple):
    """Per-language log priors and n-gram log probabilities (one row per hash bucket)."""

    languages: list[str]
    log_prior: np.ndarray
    log_grams: np.ndarray


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts of each full ``text`` by ``lang``, ignoring other columns.

    Rows with a null language or no letters contribute no n-grams, and duplicates count each time.
    Counts are pre-aggregated per partition, so the shuffle is unaffected by language skew.
    """
    train_df = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    train_df = train_df.where(F.col("lang").isNotNull())
    language_counts = sorted(
        train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [language for language, _ in language_counts]
    bucket_bits = min(
        _MAX_BUCKET_BITS, (_MAX_CELLS // max(len(language_counts), 1)).bit_length() - 1
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << bucket_bits))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in text_slices(texts):
                    totals[languages.index(language.as_py())] += _count_ngrams(
                        texts[rows], bucket_bits
                    )
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "n": totals.ravel()[cells].astype(np.int64)}
        )

    partial_counts = train_df.mapInArrow(count_partition_ngrams, "cell LONG, n LONG")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << bucket_bits))
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()

    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 2.0**-bucket_bits) / (len(observed) + 1)
    log_grams = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background)
    doc_counts = np.array([count for _, count in language_counts], float)[observed]
    return LanguageModel(
        [languages[index] for index in observed],
        np.log(doc_counts / doc_counts.sum()),
        np.ascontiguousarray(log_grams.T, np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``mixture``.

    Each additional language must improve the log-likelihood by ``penalty`` plus half the log of
    the word count. The mixture is sorted by descending ``share`` of words. The score is the primary
    language's share times the posterior probability that the text's best single language is among
    those selected. Ties are broken by language sort order.

    Returns one row per input row, including duplicates and rows with a null ID. If the text is null
    or has no letters, or the model has no languages, the result is ``und`` with score 0 and an
    empty mixture. Long texts are not truncated, and other columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 8)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*model_broadcast.value)
        for batch in split_batches(batches, slice_bytes):
            results = [(UNDETERMINED, 0.0, [])] * len(batch)
            for row, posterior, mixture in _infer_mixtures(
                batch["text"], local_model, penalty
            ):
                primary_language, share = mixture[0]
                results[row] = primary_language, min(share * posterior, 1.0), mixture
            yield pa.record_batch(
                [batch["doc_id"], *zip(*results, strict=True)], schema=_RESULT_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        predict_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _infer_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Iterator[tuple[int, float, list[tuple[str, float]]]]:
    """Yield (row index, posterior of the selected languages, mixture) for texts with letters."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    letters, lengths = _extract_letters(words.vocabulary)
    has_letters = lengths[words.codes] > 0
    counts = np.diff(lengths_to_offsets(has_letters)[words.bounds])
    rows = np.flatnonzero(counts)
    codes = words.codes[has_letters]
    if not (model.languages and rows.size):
        return
    counts = counts[rows]
    weights = np.ceil(lengths / _WORD_BYTES).astype(np.float32)[codes]
    likelihoods = _word_likelihoods(letters, lengths, model).take(codes, axis=1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values * weights, lengths_to_offsets(counts)[:-1], axis=-1
        )

    def repeat_per_word(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, counts, axis=-1)

    log_scores = sum_per_text(np.log(likelihoods)) + model.log_prior[:, None]
    posteriors = np.exp(log_scores - log_scores.max(axis=0))
    posteriors /= posteriors.sum(axis=0)
    selected, shares = log_scores.argmax(axis=0)[None], np.ones(
        (1, len(rows)), np.float32
    )
    marginal = np.take_along_axis(likelihoods, repeat_per_word(selected), axis=0)[0]

    while rows.size:
        estimated_gains = sum_per_text(
            np.log(1 - _FIRST_SHARE + _FIRST_SHARE * likelihoods / marginal)
        )
        np.put_along_axis(estimated_gains, selected, -np.inf, axis=0)
        candidates = np.vstack([selected, estimated_gains.argmax(axis=0)])
        components = np.take_along_axis(
            likelihoods, repeat_per_word(candidates), axis=0
        )
        n_words = sum_per_text(1)
        new_shares = np.vstack(
            [(1 - _FIRST_SHARE) * shares, np.full_like(shares[0], _FIRST_SHARE)]
        )
        for _ in range(_EM_STEPS):
            joint = components * repeat_per_word(new_shares)
            new_shares = sum_per_text(joint / joint.sum(axis=0)) / n_words
        new_marginal = (components * repeat_per_word(new_shares)).sum(axis=0)
        accepted = (
            sum_per_text(np.log(new_marginal / marginal))
            > penalty + np.log(n_words) / 2
        )
        accepted &= len(candidates) <= len(model.languages)

        for text_index in np.flatnonzero(~accepted):
            languages = [model.languages[index] for index in selected[:, text_index]]
            mixture = zip(languages, shares[:, text_index].tolist(), strict=True)
            posterior = posteriors[selected[:, text_index], text_index].sum()
            yield rows[text_index], posterior, sorted(
                mixture, key=lambda pair: (-pair[1], pair[0])
            )
        is_active = repeat_per_word(accepted)
        likelihoods, weights, marginal = (
            likelihoods[:, is_active],
            weights[is_active],
            new_marginal[is_active],
        )
        rows, counts, posteriors = (
            rows[accepted],
            counts[accepted],
            posteriors[:, accepted],
        )
        selected, shares = candidates[:, accepted], new_shares[:, accepted]


def _word_likelihoods(
    letters: np.ndarray, lengths: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return each word's likelihood relative to its best language, with one row per language."""
    bucket_bits = len(model.log_grams).bit_length() - 1
    byte_log_probs = sum(
        model.log_grams.take(buckets, axis=0) * within_word[:, None]
        for buckets, within_word in _hash_ngrams(letters, lengths, bucket_bits)
    )
    log_probs = np.zeros((len(model.languages), len(lengths)), np.float32)
    log_probs[:, lengths > 0] = np.add.reduceat(
        byte_log_probs, lengths_to_offsets(lengths[lengths > 0])[:-1]
    ).T
    # Each byte appears in n-grams of every size, so the sum overcounts its evidence.
    return (
        np.exp((log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_SIZE) + _LOANWORD_ODDS
    )


def _count_ngrams(texts: pa.Array, bucket_bits: int) -> np.ndarray:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    letters, lengths = _extract_letters(words.vocabulary)
    occurrences = np.repeat(np.bincount(words.codes, minlength=len(lengths)), lengths)
    ngrams = _hash_ngrams(letters, lengths, bucket_bits)
    return sum(
        np.bincount(buckets, occurrences * within_word, 1 << bucket_bits)
        for buckets, within_word in ngrams
    )


def _extract_letters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words' lowercased, space-padded letters as bytes, and each word's byte length."""
    lower = pc.utf8_lower(vocabulary).cast(pa.string())
    has_non_letters = pc.invert(pc.utf8_is_alpha(lower))
    cleaned = pc.replace_substring_regex(
        lower.filter(has_non_letters), r"^\PL+|[^\pL\pM]+", ""
    )
    lower = pc.replace_with_mask(lower, has_non_letters, cleaned)
    padded = pc.if_else(
        pc.equal(lower, ""), "", pc.binary_join_element_wise("", lower, "", " ")
    )
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[0]
    return (
        np.frombuffer(joined.as_buffer(), np.uint8),
        pc.binary_length(padded).to_numpy(),
    )


def _hash_ngrams(
    letters: np.ndarray, lengths: np.ndarray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash bucket at every byte and a mask of n-grams within one word."""
    remaining_bytes = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    ngrams = np.zeros(len(letters), np.uint32)
    for step in range(_MAX_NGRAM_SIZE):
        ngrams = (ngrams << 8) | np.roll(letters, -step)
        yield (ngrams * np.uint32(0x9E3779B1)) >> (
            32 - bucket_bits
        ), remaining_bytes > step
