"""Byte-pair encoding with a distinct-word lookup table, and decoding with a token lookup table.

Spark splits the texts into words and counts them, each distinct word is tokenized once, and the
token IDs are joined back by position. The most frequent words are broadcast, up to a size limit.
Only the remaining (rare) words use a shuffle join, so neither hot keys nor a growing vocabulary
can overload a single task. For that join, each text is shuffled as compressed word indices.

The two broadcast joins (word to token IDs, and token ID to bytes) run on each document's Arrow
array. Exploding to one Spark row per word or token and regrouping costs several times more.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazeline.lineage import checkpoint
from hazeline.llm.frames import Workspace, row_key, select_id_and_text
from hazeline.llm.words import (
    hash_strings,
    lengths_to_offsets,
    split_batches,
    slice_by_size,
)
from hazeline.llm.workers import (
    Task,
    with_memory_cleanup,
    limit_arrow_batch_size,
    release_memory,
)

# Maximum size in bytes of the broadcast part of the word table.
COMMON_WORDS_MAX_BYTES = 32 << 20

# Approximate number of words or tokens that a task joins at a time.
_SLICE_ITEMS = 1 << 18

# Boundaries that no token crosses: at or before whitespace, and between a word and "." or ",".
_AT_SPACES = r"\s+"
_BEFORE_SPACES = r"(?= [\p{L}\p{N}])"
_PUNCTUATION_SPLIT_PATTERN = "(?=[.,])(?<=[a-z])"

_WORD_SEQUENCE_SCHEMA = "key BINARY, doc_id LONG, n_words LONG, outline BINARY"
_ENCODED_SCHEMA = "doc_id LONG, ids ARRAY<INT>, packed BINARY"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    max_broadcast_bytes: int = COMMON_WORDS_MAX_BYTES,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``packed`` (little-endian uint32 IDs).

    The IDs match the tokenizers library's output for the full text without added special tokens,
    truncation or padding. The tokenizer must not merge across words: it must separate letters from
    punctuation, and either drop whitespace or attach a space to the following word.

    Returns one row per input row, including duplicates and rows with a null ID. Null or empty text
    produces no tokens, an empty DataFrame produces no rows, and other columns are ignored.
    """
    prepared_df, encode_batches = _prepare_encoding(
        docs, tokenizer_path, max_broadcast_bytes
    )
    return prepared_df.mapInArrow(with_memory_cleanup(encode_batches), _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with the ``decoded`` text, preserving all other columns.

    The text matches the tokenizers library's output with special tokens retained. The tokenizer
    must have a byte-level decoder or none. Null and unknown IDs are skipped, and a null or empty
    array decodes to "". Duplicate rows are kept, and an existing ``decoded`` column is overwritten.
    """
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        _load_token_bytes(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from _decode_token_ids(id_lists, vocabulary)
            release_memory()

    return encoded_df.withColumn("decoded", decode_udf("ids")).drop("ids")


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    max_broadcast_bytes: int = COMMON_WORDS_MAX_BYTES,
) -> DataFrame:
    """Encode and decode each row, returning the output of ``encode`` plus a ``decoded`` column.

    Both joins run in a single Python step. Chaining ``encode`` and ``decode`` would need two
    workers per task and serialize every token ID to the JVM and back.
    """
    prepared_df, encode_batches = _prepare_encoding(
        docs, tokenizer_path, max_broadcast_bytes
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _load_token_bytes(tokenizer_path)
    )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches):
            decoded = pa.concat_arrays(_decode_token_ids(batch["ids"], vocabulary))
            yield batch.append_column("decoded", decoded)

    return prepared_df.mapInArrow(
        with_memory_cleanup(encode_and_decode), f"{_ENCODED_SCHEMA}, decoded STRING"
    )


def _prepare_encoding(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int
) -> tuple[DataFrame, Task]:
    """Build the word table and return one row per text, plus the function that encodes the rows."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    id_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()) + 1)
    drops_spaces = not tokenizer.encode(" ", add_special_tokens=False).ids
    split_pattern = (
        f"{_AT_SPACES if drops_spaces else _BEFORE_SPACES}|{_PUNCTUATION_SPLIT_PATTERN}"
    )
    words = F.split(F.coalesce("text", F.lit("")), split_pattern).alias("words")
    texts_df = select_id_and_text(docs)
    split_df = texts_df.select(row_key().alias("key"), "doc_id", words)

    with Workspace(docs.sparkSession, "words") as workspace:
        counts_df = (
            texts_df.select(F.explode(words).alias("text")).groupBy("text").count()
        )
        word_table = workspace.keep(_encode_words(counts_df, tokenizer_json, id_dtype))
        cutoff = _find_frequency_cutoff(word_table, max_broadcast_bytes)
        common = _broadcast_word_table(word_table.filter(F.col("level") > cutoff))
        build_sequences = partial(_build_word_sequences, common)
        merge_ids = partial(_merge_token_ids, common, id_dtype)
        if cutoff < 0:
            return split_df, lambda batches: merge_ids(
                map(_add_null_rare_column, build_sequences(batches))
            )

        rare_words_df = workspace.keep(
            _extract_rare_words(split_df.drop("doc_id"), common)
        )
        # This join has no hot keys: the broadcast is filled by words that are at least as frequent.
        grouped = rare_words_df.join(
            word_table.filter(F.col("level") <= cutoff), "word"
        ).groupBy("key")
        ordered_ids = F.sort_array(
            F.collect_set(F.struct("position", F.hex("ids").alias("ids")))
        )
        rare_ids_df = grouped.agg(
            F.unhex(F.array_join(ordered_ids["ids"], "")).alias("rare")
        )
        sequences_df = split_df.mapInArrow(
            with_memory_cleanup(build_sequences), _WORD_SEQUENCE_SCHEMA
        )
        return (
            sequences_df.join(checkpoint(workspace.keep(rare_ids_df)), "key", "left"),
            merge_ids,
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(
    counts_df: DataFrame, tokenizer_json: str, unit: np.dtype
) -> DataFrame:
    """Tokenize each distinct ``word``, returning its ``ids`` and log-scale frequency ``level``.

    The IDs are packed as bytes with dtype ``unit``, whose maximum is the end-of-word sentinel.
    """
    tokenizer_broadcast = counts_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _load_tokenizer(tokenizer_broadcast.value)
        sentinel = np.iinfo(unit).max
        for batch in split_batches(batches):
            encodings = tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids = [
                np.array([*encoding.ids, sentinel], unit).tobytes()
                for encoding in encodings
            ]
            level = (4 * np.log2(batch["count"].to_numpy())).astype(np.int32)
            yield pa.record_batch({"word": batch["text"], "ids": ids, "level": level})

    return counts_df.mapInArrow(
        with_memory_cleanup(encode_words), "word STRING, ids BINARY, level INT"
    )


def _find_frequency_cutoff(word_table: DataFrame, budget_bytes: int) -> int:
    """Return the frequency level above which all words fit the budget, or -1 if the table fits."""
    row_bytes = F.octet_length("word").cast("long") + F.octet_length("ids") + 16
    for level, level_bytes in sorted(
        word_table.groupBy("level").agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget_bytes -= level_bytes
        if budget_bytes < 0:
            return level
    return -1


def _broadcast_word_table(word_table: DataFrame) -> Broadcast:
    """Broadcast the given word table rows, sorted by descending frequency, with a hash index."""
    table = word_table.toArrow().sort_by([("level", "descending")])
    words, ids = (table[name].combine_chunks() for name in ("word", "ids"))
    hashes = hash_strings(words)
    hash_order = np.argsort(hashes).astype(np.int32)
    return word_table.sparkSession.sparkContext.broadcast(
        (hashes[hash_order], hash_order, words, ids)
    )


def _lookup_word_indices(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with per-text word offsets and 1-based word indices (0 for rare words)."""
    hashes, hash_order, common_words, _ = common.value
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        for rows in slice_by_size(lengths, _SLICE_ITEMS):
            words = batch["words"][rows].flatten().dictionary_encode()
            probe_hashes = hash_strings(words.dictionary)
            slots = np.searchsorted(hashes, probe_hashes)
            word_indices = np.zeros(len(probe_hashes), "<u4")
            pending = np.flatnonzero(slots < len(hashes))
            while (
                pending := pending[hashes[slots[pending]] == probe_hashes[pending]]
            ).size:
                candidates = hash_order[slots[pending]]
                is_match = pc.equal(
                    common_words.take(candidates), words.dictionary.take(pending)
                )
                word_indices[pending] = np.where(is_match, candidates + 1, 0)
                slots += 1
                pending = pending[
                    (word_indices[pending] == 0) & (slots[pending] < len(hashes))
                ]
            yield batch[rows], lengths_to_offsets(lengths[rows]), word_indices[
                words.indices.to_numpy()
            ]


def _extract_rare_words(split_df: DataFrame, common: Broadcast) -> DataFrame:
    """Return each word missing from the broadcast table, with its row ``key`` and ``position``."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, word_offsets, word_indices in _lookup_word_indices(batches, common):
            positions = np.flatnonzero(word_indices == 0)
            row_indices = np.searchsorted(word_offsets, positions, "right") - 1
            keys = batch["key"].take(row_indices)
            words = batch["words"].flatten().take(positions)
            yield pa.record_batch(
                {
                    "key": keys,
                    "position": positions - word_offsets[row_indices],
                    "word": words,
                }
            )

    return split_df.mapInArrow(
        with_memory_cleanup(find_rare_words), "key BINARY, position LONG, word STRING"
    )


def _build_word_sequences(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as word indices, split into byte planes (lowest first) and compressed."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch, word_offsets, word_indices in _lookup_word_indices(batches, common):
        bytes_per_text = np.split(
            word_indices.view(np.uint8).reshape(-1, 4), word_offsets[1:-1]
        )
        sequences = [
            compress(index_bytes.T.tobytes()) for index_bytes in bytes_per_text
        ]
        key_columns = {name: batch[name] for name in ("key", "doc_id")}
        yield pa.record_batch(
            {**key_columns, "n_words": np.diff(word_offsets), "outline": sequences}
        )


def _add_null_rare_column(outlines: pa.RecordBatch) -> pa.RecordBatch:
    return outlines.append_column("rare", pa.nulls(len(outlines), pa.binary()))


def _lookup_common_token_ids(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Yield batch slices with per-text word offsets and each word's token IDs (null if rare)."""
    decompress = zstandard.ZstdDecompressor().decompress
    ids = common.value[-1]
    for batch in batches:
        lengths = batch["n_words"].to_numpy()
        for rows in slice_by_size(lengths, _SLICE_ITEMS):
            byte_planes = map(decompress, batch["outline"][rows].to_pylist())
            index_bytes = np.hstack(
                [np.frombuffer(p, np.uint8).reshape(4, -1) for p in byte_planes]
            )
            word_indices = np.frombuffer(index_bytes.T.tobytes(), "<i4")
            ids_per_word = ids.take(pa.array(word_indices - 1, mask=word_indices == 0))
            yield batch[rows], lengths_to_offsets(lengths[rows]), ids_per_word


def _merge_token_ids(
    common: Broadcast, unit: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the token IDs of each text's ``rare`` and common words, preserving word order."""
    sentinel = np.iinfo(unit).max
    for batch, word_offsets, ids_per_word in _lookup_common_token_ids(batches, common):
        rare_ids = _numbers(batch["rare"].drop_null(), unit)
        ids_per_rare_word = _to_binary_array(
            rare_ids, np.append(0, np.flatnonzero(rare_ids == sentinel) + 1)
        )
        delimited_ids = _numbers(
            pc.replace_with_mask(
                ids_per_word, ids_per_word.is_null(), ids_per_rare_word
            ),
            unit,
        )
        offsets = (
            np.append(0, np.flatnonzero(delimited_ids == sentinel) + 1)[word_offsets]
            - word_offsets
        )
        ids = delimited_ids[delimited_ids != sentinel].astype("<i4")
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        packed = _to_binary_array(ids, offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": id_lists, "packed": packed}
        )


def _decode_token_ids(id_lists: pa.Array, vocabulary: Broadcast) -> Iterator[pa.Array]:
    """Decode lists of token IDs to text, yielding one slice at a time."""
    token_table, separator = vocabulary.value
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    for rows in slice_by_size(lengths, _SLICE_ITEMS):
        matches = pc.index_in(id_lists[rows].flatten(), token_table["id"])
        valid_offsets = lengths_to_offsets(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = token_table["piece"].take(matches.drop_null())
        tokens_per_text = pa.ListArray.from_arrays(
            valid_offsets[lengths_to_offsets(lengths[rows])], tokens
        )
        texts = pc.binary_join(tokens_per_text, separator).to_pylist()
        yield pa.array([text.decode(errors="replace") for text in texts])


def _numbers(binary_array: pa.Array, unit: np.dtype) -> np.ndarray:
    """Concatenate binary values and read them as a NumPy array of dtype ``unit``."""
    single_list = pa.ListArray.from_arrays(
        [0, len(binary_array)], binary_array.cast(pa.binary())
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), unit)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at the given offsets into an Arrow binary array."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _load_token_bytes(tokenizer_path: str) -> tuple[pa.RecordBatch, bytes]:
    """Load the ID-to-bytes table and the token separator. Their size is bounded by the file's."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = _load_tokenizer(tokenizer_json).get_vocab(with_added_tokens=True)
    decoder = json.loads(tokenizer_json).get("decoder")
    if decoder is None:
        token_bytes = [token.encode() for token in vocabulary]
        separator = b" "
    elif decoder["type"] == "ByteLevel":
        # Visible Latin-1 characters map to themselves; the other bytes map to U+0100 onwards.
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(b): b for b in printable} | {
            chr(256 + n): b for n, b in enumerate(non_printable)
        }
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token in vocabulary
        ]
        separator = b""
    else:
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    ids = pa.array(vocabulary.values(), pa.int32())
    return pa.record_batch({"id": ids, "piece": token_bytes}), separator
