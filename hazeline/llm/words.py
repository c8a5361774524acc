"""Words and word hashes of many texts at once, for use inside tasks."""

import itertools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc

# Tasks work on about this much text at a time, which bounds their memory. No text is cut.
SLICE_BYTES = 1 << 20


def _build_translation_table(separators: Iterable[str]) -> bytes:
    """A byte translation that lower-cases A-Z and turns the separators into spaces."""
    blanks = "".join(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + blanks).encode(),
        (string.ascii_lowercase + " " * len(blanks)).encode(),
    )


# Two ways to split words: at ASCII white space, or at all ASCII but letters and digits.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    char for char in map(chr, range(128)) if not char.isalnum()
)


class TokenizedTexts(NamedTuple):
    """The words of several texts: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, folding: bytes) -> TokenizedTexts:
    """Split texts into words with A-Z in lower case; a null text has none."""
    encoded = utf8_bytes(texts)
    folded = b" ".join([b"", *encoded, b""]).translate(folding)
    edges = np.flatnonzero(np.diff(np.frombuffer(folded, np.uint8) != ord(" ")))
    starts, ends = edges[::2], edges[1::2]
    buffers = [lengths_to_offsets(ends - starts), folded.translate(None, b" ")]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a ``bytes`` object; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, utf8_bytes(texts)), np.uint64, len(texts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, remaining: np.ndarray, size: int) -> np.ndarray:
    """At each word, a hash of the ``size`` words from there, or of as many as its text has left."""
    grams = hashes.copy()
    for step in range(1, size):
        longer = mix64(grams[:-step]) + hashes[step:]
        np.copyto(grams[:-step], longer, where=remaining[:-step] > step)
    return mix64(grams)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive ranges of whole rows whose lengths add up to about ``size``."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths + 1)[:-1] // size, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*firsts, len(lengths)]))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts of about ``size`` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut up by the size of their column ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], size):
            yield batch[rows]
