"""Executor-side near-duplicate detection: MinHash signatures and clustering within a tile."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazeline.llm.words import (
    WHITESPACE_TRANSLATION,
    hash_ngrams,
    lengths_to_offsets,
    mix64,
    split_words,
    text_slices,
)

# Number of shingles hashed per block, sized to fit in the CPU cache.
_HASH_BLOCK = 512

# Maximum candidates verified per batch. Candidates merged by an earlier batch are skipped.
_CONFIRM_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word-shingle Jaccard similarity is at least ``percent``.

    ``miss_rate`` is the accepted false-negative probability: the chance that a pair exactly at the
    threshold matches on too few signature ``coordinates`` to be verified. That probability drops
    sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "need a word a shingle, a percentage and enough coordinates for it"
            )

    @property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that stays within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in itertools.accumulate(binomial_pmf))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    shingle_sets = []
    for row_slice in text_slices(texts):
        words = split_words(texts[row_slice], WHITESPACE_TRANSLATION)
        ngram_hashes = hash_ngrams(words.hashes(), words.remaining, shingle_words)
        sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        for start, size in zip(words.bounds[:-1], sizes, strict=True):
            hashes = np.sort(ngram_hashes[start : start + size])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per set, using a separate permutation for each coordinate.

    Each entry is a 64-bit key for the (coordinate, minimum hash) pair.
    """
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint64).max, np.uint64
    )
    for row, shingles in zip(min_hashes, shingle_sets, strict=True):
        for start in range(0, len(shingles), _HASH_BLOCK):
            permuted = shingles[start : start + _HASH_BLOCK, None] * multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    return (min_hashes ^ multipliers).view(np.int64)


def cluster_tile(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: int
) -> np.ndarray:
    """Cluster a tile's near duplicates and return, per row, the ``label`` of its group's first row.

    A row's candidates are the earlier rows on the posting lists of its ``prefix``. Candidates
    already in its group are skipped, so a large group costs about one verification per row. Hash
    collisions are counted from the signatures to avoid merging the long posting lists outside the
    prefix. Candidates with at least ``min_matches`` collisions are verified by exact Jaccard
    similarity, in descending order of collision count.
    """
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocab, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets, shingle_mask = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(
        len(vocab), bool
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    labels = tile["label"].to_numpy()
    _, first_rows, label_codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    groups = first_rows[label_codes]

    for row, posting_lists in enumerate(
        _earlier_postings(tile["prefix"].combine_chunks())
    ):
        if not posting_lists:
            continue
        candidates = np.flatnonzero(np.bincount(np.concatenate(posting_lists)))
        candidates = candidates[groups[candidates] != groups[row]]
        collisions = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_matches)]
        ]

        shingle_mask[shingle_sets[row]], batch_size = True, 1
        while candidates.size:
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            hits = shingle_mask[
                np.concatenate([shingle_sets[candidate] for candidate in batch])
            ]
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[batch] - overlap
            matches = batch[100 * overlap >= similarity.percent * union]
            if matches.size:
                groups_to_merge = groups[[row, *matches]]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
                candidates = candidates[groups[candidates] != groups[row]]
            batch_size = min(16 * batch_size, _CONFIRM_BATCH)
        shingle_mask[shingle_sets[row]] = False
    return labels[groups]


def _earlier_postings(prefixes: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Yield each row's non-empty prefix posting lists, restricted to earlier rows."""
    keys = prefixes.flatten().to_numpy()
    lengths = prefixes.value_lengths().to_numpy()
    sort_order = np.argsort(keys, kind="stable")
    posting_rows = np.repeat(np.arange(len(prefixes)), lengths)[sort_order]
    starts = np.searchsorted(keys[sort_order], keys)
    ends = np.argsort(sort_order)
    for first, last in itertools.pairwise(lengths_to_offsets(lengths)):
        ranges = zip(
            starts[first:last].tolist(), ends[first:last].tolist(), strict=True
        )
        yield [posting_rows[start:end] for start, end in ranges if start < end]
