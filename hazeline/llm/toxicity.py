"""Score toxicity with a classifier trained only on confirmed toxic and unlabelled documents.

Unlabelled text is a mixture with a known fraction of toxic documents, the class prior. The risk on
clean text is therefore the risk on unlabelled text minus the prior times the risk on toxic text.
Overfitting drives this estimate below zero, which triggers a corrective gradient step (non-negative
positive-unlabelled learning; Kiryo, Niu, du Plessis and Sugiyama, 2017).

Features are hashed words and word stems. Document frequencies are used to select the features
(``cues``) that are far more common in toxic text, and a linear model is fitted on them. Rare words
in a heavily duplicated toxic document would qualify too, so a feature must occur in varied contexts.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import select_id_and_text
from hazeline.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    hash_strings,
    mix64,
    split_batches,
    split_words,
    text_slices,
)
from hazeline.llm.workers import with_memory_cleanup, release_memory
from hazeline.operators.skew import join_lookup

THRESHOLD = 0.3

# Approximate cap on the training sample, applied separately to toxic and unlabelled documents.
MAX_EXAMPLES = 30_000

# Every feature is a hash bucket, so the bucket count bounds the model size.
_BUCKET_BITS = 22
_STEM_LENGTHS = (4, 6, 8)

# A feature must beat chance by this log-likelihood ratio and make toxicity more likely than not.
_MIN_EVIDENCE, _MIN_PURITY = 6.0, 0.5

_STEPS, _STEP_SIZE, _DECAY = 400, 0.05, 1e-5


class ToxicityModel(NamedTuple):
    """A linear model: sorted feature hash buckets, their weights, and the bias in log-odds."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1; null and empty texts get the lowest score."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for rows in text_slices(texts):
                doc_indices, feature_indices, values = _vectorize_texts(
                    texts[rows], self.cues
                )
                logits[rows] += np.bincount(
                    doc_indices,
                    values * self.weights[feature_indices],
                    len(texts[rows]),
                )
            release_memory()
            return pa.array(_sigmoid(logits))

        return toxicity(text.cast("string"))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model on ``docs``, labelling those with a ``doc_id`` in ``confirmed`` as toxic.

    ``prior`` is the overall fraction of toxic documents. Feature selection uses every document and
    keeps all qualifying features; only the weights are fitted on a hash-based sample, bounded by
    ``max_examples``. Null ids never match and null text is treated as empty. Duplicate rows all
    count in feature selection but are deduplicated for fitting. Other columns are ignored. With no
    toxic examples or no selected features, the model classifies every text as clean.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    labels = confirmed.select(
        F.col("doc_id").cast("long"), F.lit(True).alias("toxic")
    ).distinct()
    df = join_lookup(
        select_id_and_text(docs), labels, ["doc_id"], "text", "left"
    ).fillna({"toxic": False})
    n_docs, n_toxic = df.agg(F.count("*"), F.count_if("toxic")).first()
    features = np.empty(0, np.int64)
    if 0 < n_toxic < n_docs:
        features = _select_features(df, n_toxic / n_docs, prior)
    if not features.size:
        return ToxicityModel(features, np.empty(0), -5.0)

    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / 2**40
    flagged_docs = df.select(
        "text",
        F.xxhash64("doc_id", "text").alias("example"),
        (F.col("toxic") & (sample_key < max_examples / n_toxic)).alias("positive"),
        (sample_key < max_examples / n_docs).alias("unlabelled"),
    )
    examples = _build_training_examples(
        flagged_docs.filter("positive OR unlabelled"), features
    )
    return ToxicityModel(features, *_minimise_risk(examples, len(features), prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with nulls."""
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _select_features(df: DataFrame, confirmed_rate: float, prior: float) -> np.ndarray:
    """Return the sorted hash buckets of the features that predict toxicity.

    Each feature occurs in ``n`` documents, ``k`` of them confirmed toxic, and has a context bitmap.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq, toxic_freq = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        contexts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in split_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
            vocab_features = _buckets(words.vocabulary)
            doc_indices, buckets, _ = _count_features(words, vocab_features)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            np.add.at(doc_freq, buckets, np.int32(1))
            np.add.at(toxic_freq, buckets[is_toxic[doc_indices]], np.int32(1))
            np.bitwise_or.at(
                contexts, *_hash_feature_contexts(words, vocab_features, is_toxic)
            )
        seen = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {
                "bucket": seen,
                "n": doc_freq[seen],
                "k": toxic_freq[seen],
                "contexts": contexts[seen],
            }
        )

    schema = "bucket LONG, n INT, k INT, contexts LONG"
    counts = (
        df.select("text", "toxic")
        .mapInArrow(with_memory_cleanup(compute_stats), schema)
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n"),
            F.sum("k").alias("k"),
            F.bit_or("contexts").alias("contexts"),
        )
    )
    # Estimate the number of distinct contexts from the bitmap using linear counting.
    n_contexts = F.log1p(-F.bit_count("contexts") / 65) / math.log1p(-1 / 65)
    n, k = F.col("n"), F.col("k")

    def compute_llr_term(observed: Column, rate: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (n * rate))).otherwise(
            0.0
        )

    diversity = F.least(n_contexts / F.greatest(k, F.lit(1)), F.lit(1.0))
    evidence = diversity * (
        compute_llr_term(k, confirmed_rate)
        + compute_llr_term(n - k, 1 - confirmed_rate)
    )
    purity = prior * k / (n * confirmed_rate)
    selected = counts.filter((evidence >= _MIN_EVIDENCE) & (purity >= _MIN_PURITY))
    return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _build_training_examples(sampled_docs: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the sample's sparse feature vectors in an order independent of partitioning."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_indices, feature_indices, values = _vectorize_texts(
                batch["text"], features
            )
            offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
            vectorized = batch.drop_columns("text")
            vectorized = vectorized.append_column(
                "cues", pa.ListArray.from_arrays(offsets, feature_indices)
            )
            yield vectorized.append_column(
                "values", pa.ListArray.from_arrays(offsets, values)
            )

    base_schema = "example LONG, positive BOOLEAN, unlabelled BOOLEAN"
    schema = f"{base_schema}, cues ARRAY<LONG>, values ARRAY<DOUBLE>"
    examples = sampled_docs.mapInArrow(with_memory_cleanup(vectorize), schema)
    return examples.dropDuplicates(["example"]).toArrow().sort_by("example")


def _minimise_risk(
    examples: pa.Table, n_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising non-negative sigmoid-loss risk."""
    doc_indices = pc.list_parent_indices(examples["cues"].combine_chunks()).to_numpy()
    feature_indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "values")
    )
    positive, unlabelled = (
        examples[name].to_numpy() for name in ("positive", "unlabelled")
    )
    toxic_coef = prior * positive / max(positive.sum(), 1)
    clean_coef = unlabelled / max(unlabelled.sum(), 1) - toxic_coef

    params = np.append(np.ones(n_features), -3.0)
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(doc_indices, values * params[feature_indices], len(examples))
            + params[-1]
        )
        scores = _sigmoid(logits)
        clean_risk = clean_coef @ scores
        logit_grad = (
            (clean_coef - toxic_coef if clean_risk >= 0 else -clean_coef)
            * scores
            * (1 - scores)
        )
        weight_grad = (
            np.bincount(feature_indices, values * logit_grad[doc_indices], n_features)
            + _DECAY * params[:-1]
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        params -= _STEP_SIZE * first_moment / (1 - 0.9**step) / denominator
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return hash buckets: one row for words and one per stem length, -1 if a word is too short."""
    lower = pc.utf8_lower(vocabulary)
    lengths = pc.utf8_length(lower).to_numpy()
    buckets = np.full((1 + len(_STEM_LENGTHS), len(lower)), -1)
    buckets[0] = hash_strings(lower) % (1 << _BUCKET_BITS)
    for row, length in enumerate(_STEM_LENGTHS, 1):
        stems = pc.utf8_slice_codeunits(lower.filter(lengths >= length), 0, length)
        stems = stems.dictionary_encode()
        hashes = hash_strings(stems.dictionary) + np.uint64(row)
        buckets[row, lengths >= length] = hashes[stems.indices.to_numpy()] % (
            1 << _BUCKET_BITS
        )
    return buckets


def _hash_feature_contexts(
    words: TokenizedTexts, vocab_features: np.ndarray, doc_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature occurrences in the selected documents and their context bits.

    The context is the previous and next word, hashed to one of 64 bits.
    """
    positions = np.flatnonzero(np.repeat(doc_mask, words.counts))
    features = vocab_features[:, words.codes[positions]]
    is_last = words.remaining[positions] == 1
    prev_word = np.where(np.roll(is_last, 1), 0, np.roll(features[0], 1))
    next_word = np.where(is_last, 0, np.roll(features[0], -1))
    bit_index = mix64(((prev_word << _BUCKET_BITS) + next_word).astype(np.uint64)) >> 58
    bitmasks = np.broadcast_to(
        (np.uint64(1) << bit_index).view(np.int64), features.shape
    )
    return features[features >= 0], bitmasks[features >= 0]


def _count_features(
    words: TokenizedTexts, vocab_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count features per document, returning document indices, features and counts."""
    features = vocab_features[:, words.codes]
    pairs = ((words.owners << _BUCKET_BITS) + features)[features >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> _BUCKET_BITS, pairs % (1 << _BUCKET_BITS), counts


def _vectorize_texts(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as document indices, feature indices and values.

    Values are length-normalised because longer texts match more features by chance.
    """
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    buckets = _buckets(words.vocabulary)
    indices = pc.index_in(buckets.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    doc_indices, feature_indices, counts = _count_features(
        words, indices.reshape(buckets.shape)
    )
    return (
        doc_indices,
        feature_indices,
        np.sqrt(counts) / (1 + words.counts[doc_indices] / 100) ** 0.5,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
