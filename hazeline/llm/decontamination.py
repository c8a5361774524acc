"""Detect benchmark contamination in training documents using winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Selection
depends only on the words in that window, so a document and a benchmark item that share a window
also share a fingerprint. The two sides are joined on fingerprint, and each candidate match is
extended word by word in both directions. There are no false negatives or false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.llm.frames import (
    Workspace,
    filter_by_row_keys,
    row_key,
    select_id_and_text,
)
from hazeline.llm.spans import merge_spans
from hazeline.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    lengths_to_offsets,
    split_batches,
    split_words,
)
from hazeline.llm.workers import with_memory_cleanup
from hazeline.operators.skew import salted_join

WINDOW_WORDS = 10

# Number of k-grams per window. A higher value gives fewer fingerprints but more spurious matches.
_GRAMS_PER_WINDOW = 4

# A bitset of benchmark fingerprints filters out most non-matches before the join. It is capped at
# 2**26 bits (8 MB); saturation only lets more candidates through to the join.
_SIEVE_BITS_PER_FINGERPRINT = 2048
_MAX_SIEVE_BITS = 1 << 26

_SEED_SCHEMA = (
    "position LONG, fingerprint LONG, window LONG,"
    " before ARRAY<STRING>, gram ARRAY<STRING>, after ARRAY<STRING>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the matched ``spans`` and ``items`` per row.

    Full texts are split on non-alphanumeric ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the entire
    item if it is shorter. ``n_hit`` counts the words covered by any matching window. Spans are
    merged, zero-based, end-exclusive word ranges. Items are deduplicated and sorted.

    Returns one row per input row, including duplicates and rows with a null ID. Null text has no
    words, and an item with no words has no windows. An item with a null ID can match but is omitted
    from ``items``. An empty benchmark matches nothing. Other columns are ignored.
    """
    with Workspace(docs.sparkSession, "contamination") as workspace:
        stats_df, matches_df = _scan(docs, benchmark, window_words, workspace)
        matches_by_key = matches_df.groupBy("key").agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
        stats_df = stats_df.join(matches_by_key, "key", "left").select(
            "doc_id",
            "n_words",
            F.coalesce(merge_spans(F.col("spans")), F.array()).alias("spans"),
            F.coalesce(F.sort_array("items"), F.array()).alias("items"),
        )
        n_hit = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return checkpoint(stats_df.withColumn("n_hit", n_hit))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the input rows, with all columns, that have no ``find_contamination`` matches."""
    with Workspace(docs.sparkSession, "contamination") as workspace:
        _, matches_df = _scan(docs, benchmark, window_words, workspace)
        return filter_by_row_keys(
            docs, matches_df.select("key").distinct(), "left_anti"
        ).select("row.*")


def winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, grams_per_window: int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    n_windows = max(len(gram_hashes) - grams_per_window + 1, 0)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.uint8)
    for step in range(1, grams_per_window):
        shifted = gram_hashes[step : step + n_windows]
        min_offsets = np.maximum(min_offsets, (shifted <= min_hashes) * np.uint8(step))
        min_hashes = np.minimum(min_hashes, shifted)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_selected)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and word count, and the matching spans by key and item."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    benchmark_seeds = workspace.keep(_build_benchmark_seeds(benchmark, window_words))
    counts_by_window = dict(benchmark_seeds.groupBy("window").count().collect())
    fingerprint_filter = _broadcast_fingerprint_filter(
        benchmark_seeds, sum(counts_by_window.values())
    )
    scanned_df = workspace.keep(
        _build_document_seeds(docs, sorted(counts_by_window), fingerprint_filter)
    )

    stats_df = scanned_df.filter("position IS NULL").select("key", "doc_id", "n_words")
    doc_seeds = (
        scanned_df.filter("position IS NOT NULL").drop("doc_id", "n_words").distinct()
    )
    return stats_df, _extend_seed_matches(
        salted_join(benchmark_seeds, doc_seeds, ["fingerprint", "window"])
    )


def _build_benchmark_seeds(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark fingerprints, each with enough context words to cover its windows."""
    items_df = benchmark.select("item_id", F.col("text").cast("string"))

    def fingerprint_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
            hashes, row_indices = words.hashes(), words.owners
            window_sizes = np.minimum(words.counts, window_words)[row_indices]
            for window_size in np.unique(window_sizes).tolist():
                positions, fingerprints = _compute_fingerprints(
                    hashes, words.remaining, window_size
                )
                size_mask = window_sizes[positions] == window_size
                seed_columns = _build_seed_columns(
                    words, positions[size_mask], fingerprints[size_mask], window_size
                )
                item_ids = batch["item_id"].take(row_indices[positions[size_mask]])
                yield pa.record_batch({"item_id": item_ids, **seed_columns})

    schema = f"item_id {dict(items_df.dtypes)['item_id']}, {_SEED_SCHEMA}"
    seeds_df = items_df.mapInArrow(with_memory_cleanup(fingerprint_items), schema)
    column_mapping = {name: f"item_{name}" for name in ("before", "gram", "after")}
    return seeds_df.drop("position").withColumnsRenamed(column_mapping).distinct()


def _broadcast_fingerprint_filter(seeds_df: DataFrame, n_seeds: int) -> Broadcast:
    n_bits = min(
        1 << (max(n_seeds, 1) * _SIEVE_BITS_PER_FINGERPRINT).bit_length(),
        _MAX_SIEVE_BITS,
    )
    bit_positions = seeds_df.select(
        F.pmod("fingerprint", F.lit(n_bits)).cast("int").alias("place")
    )
    nonzero_cells = (
        bit_positions.groupBy(F.shiftright("place", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bitset)


def _build_document_seeds(
    docs: DataFrame, window_sizes: Sequence[int], fingerprint_filter: Broadcast
) -> DataFrame:
    """Return one row per document (with null ``position``) and one per candidate fingerprint."""

    def fingerprint_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = fingerprint_filter.value
        empty = np.empty(0, np.int64)
        for batch in split_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
            hashes = words.hashes()
            remaining = words.remaining
            doc_columns = {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
            }
            empty_columns = _build_seed_columns(words, empty, empty, 1).items()
            yield pa.record_batch(
                doc_columns
                | {n: pa.nulls(len(batch), c.type) for n, c in empty_columns}
            )
            for window_size in window_sizes:
                positions, fingerprints = _compute_fingerprints(
                    hashes, remaining, window_size
                )
                in_filter = (
                    bitset[(fingerprints >> 6) & (len(bitset) - 1)]
                    >> (fingerprints & 63)
                ) & 1 == 1
                row_indices = (
                    np.searchsorted(words.bounds, positions[in_filter], "right") - 1
                )
                seed_columns = _build_seed_columns(
                    words, positions[in_filter], fingerprints[in_filter], window_size
                )
                yield pa.record_batch(
                    {n: c.take(row_indices) for n, c in doc_columns.items()}
                    | seed_columns
                )

    texts_df = select_id_and_text(docs).withColumn("key", row_key())
    return texts_df.mapInArrow(
        with_memory_cleanup(fingerprint_docs),
        f"key BINARY, doc_id LONG, n_words LONG, {_SEED_SCHEMA}",
    )


def _choose_kgram_size(window_size: int) -> int:
    """Choose k, keeping it relatively large for short windows as single words match too often."""
    return max(window_size - _GRAMS_PER_WINDOW + 1, min(window_size, _GRAMS_PER_WINDOW))


def _compute_fingerprints(
    hashes: np.ndarray, remaining: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    k = _choose_kgram_size(window_size)
    gram_hashes = hash_ngrams(hashes, remaining, k)
    positions = winnow(
        gram_hashes, np.flatnonzero(remaining >= window_size), window_size - k + 1
    )
    return positions, gram_hashes[positions].view(np.int64)


def _build_seed_columns(
    words: TokenizedTexts,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window_size: int,
) -> dict[str, pa.Array]:
    """Build columns of fingerprints, k-grams and context words on each side (nearest first)."""
    k = _choose_kgram_size(window_size)
    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
    text_positions = positions - words.bounds[row_indices]
    n_trailing = words.bounds[row_indices + 1] - positions - k

    def gather_words(
        starts: np.ndarray, lengths: np.ndarray, direction: int
    ) -> pa.Array:
        offsets = lengths_to_offsets(lengths)
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        codes = words.codes[np.repeat(starts, lengths) + direction * steps]
        return pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(codes).cast(pa.string())
        )

    return {
        "position": pa.array(text_positions),
        "fingerprint": pa.array(fingerprints),
        "window": pa.array(np.full(len(positions), window_size)),
        "before": gather_words(
            positions - 1, np.minimum(text_positions, window_size - k), -1
        ),
        "gram": gather_words(positions, np.full(len(positions), k), 1),
        "after": gather_words(
            positions + k, np.minimum(n_trailing, window_size - k), 1
        ),
    }


def _extend_seed_matches(candidates_df: DataFrame) -> DataFrame:
    """Extend each shared k-gram while the words match, keeping spans at least one window long."""

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    start = F.col("position") - common_prefix_length("before")
    end = F.col("position") + F.size("gram") + common_prefix_length("after")
    span = F.struct(start.alias("start"), end.alias("end"))
    extended_df = candidates_df.withColumn("span", span).filter("gram = item_gram")
    return extended_df.filter("span.end - span.start >= window").select(
        "key", "item_id", "span"
    )
