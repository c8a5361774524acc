import random
import struct

import pytest
from tokenizers import Tokenizer

from hazeline.llm import bpe
from hazeline.llm.corpus import WORD_TOKENIZER, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    get_physical_plan,
    prose,
    to_multiset,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\u2028",
    "\x00",
    "\u0301",
    "\ufeff",
    "'s",
    "'",
]
TEXT_FRAGMENTS += (
    "ΟΔΟΣ İ e 漢字 😀 42 . <|endoftext|> <|ENDOFTEXT|> </w> Word word ß".split()
)


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [
        (WORD_TOKENIZER, bpe.COMMON_WORDS_MAX_BYTES),
        (WORD_TOKENIZER, 0),
        ("byte_bpe_50k.json", 20_000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, common_bytes):
    rng = random.Random(5)
    path = get_tokenizer_path(name)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for n in range(150)
    ] + EDGE_CASE_ROWS
    rows += [(500, " ".join(prose(1, 120_000))), (501, "x" * 20_000)]
    encoded_df = bpe.encode(documents(spark, rows), path, common_bytes)
    actual = bpe.decode(encoded_df, path).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, struct.pack(f"<{len(ids)}I", *ids), decoded))
    assert to_multiset(actual) == to_multiset(expected)
    round_trip_df = bpe.round_trip(documents(spark, rows), path, common_bytes)
    assert get_physical_plan(round_trip_df).count("MapInArrow") == 1 + (
        common_bytes < bpe.COMMON_WORDS_MAX_BYTES
    )
    assert to_multiset(round_trip_df.drop("ids").collect()) == to_multiset(expected)


def test_decode_skips_invalid_ids_and_preserves_other_columns(spark):
    rows = [(1, None), (2, []), (3, [None, 0, 10**6, -1, 1]), (None, [2])]
    encoded_df = make_df(spark, rows, "doc_id LONG, ids ARRAY<INT>")
    actual = (
        bpe.decode(encoded_df, get_tokenizer_path())
        .select("doc_id", "position", "decoded")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        [(1, "x", ""), (2, "x", ""), (3, "x", '! "'), (None, "x", "#")]
    )
    decoded_df = bpe.decode(encoded_df.select("ids"), get_tokenizer_path())
    assert sorted(row.decoded for row in decoded_df.collect()) == ["", "", '! "', "#"]


def test_empty_input_returns_no_rows(spark):
    encoded_df = bpe.encode(documents(spark, []), get_tokenizer_path())
    assert bpe.decode(encoded_df, get_tokenizer_path()).collect() == []
    assert bpe.round_trip(documents(spark, []), get_tokenizer_path()).collect() == []
