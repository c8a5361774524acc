"""Tests for license notice detection. The misspellings in this file are intentional."""

import random
import re

import pytest

from hazeline.llm.licenses import (
    LICENSE_NAMES,
    LICENSE_PHRASES,
    Notice,
    _NoticeMatcher,
    scan_licenses,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, to_multiset


def tokenize(text: str | None) -> list[str]:
    return [
        w.decode()
        for w in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_license_names_match_on_consecutive_words(spark):
    fragments = [
        "MIT",
        "mit",
        "submit",
        "license",
        "LICENSE.",
        "licenses",
        "Apache",
        "general\npublic",
    ]
    rng = random.Random(6)
    rows = [
        (n, " ".join(rng.choices([*fragments, "é", "--"], k=40))) for n in range(100)
    ] + EDGE_CASE_ROWS
    rows += [(500, " ".join(prose(1, 100_000)) + " mit-license" * 500)]

    def brute_force_scan(text: str | None) -> tuple:
        words = tokenize(text)
        names = [(n.label, tokenize(n.text)) for n in LICENSE_NAMES]
        return len(words), [
            (start, label)
            for start in range(len(words))
            for label, name in names
            if words[start : start + len(name)] == name
        ]

    actual = scan_licenses(documents(spark, rows), LICENSE_NAMES).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, [(n.word, n.label) for n in row.notices])
        for row in actual
    ) == to_multiset((doc_id, *brute_force_scan(text)) for doc_id, text in rows)


@pytest.mark.parametrize(
    "notice", [n for n in LICENSE_PHRASES if n.max_edits and len(n.text) < 28]
)
def test_seed_search_finds_all_matches_within_max_edits(notice):
    rng = random.Random(notice.text)
    matcher = _NoticeMatcher([notice])
    phrase = " ".join(tokenize(notice.text))
    for _ in range(120):
        mutated_chars = list(phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            position = rng.randrange(len(mutated_chars) + 1)
            mutated_chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "é", " "]
            )
        words = tokenize(f"see {''.join(mutated_chars)} now")
        min_distance = min(
            edit_distance(phrase, " ".join(words[start:end]))
            for start in range(3)
            for end in range(len(words) - 2, len(words) + 1)
        )
        actual = [
            edits for _, _, edits, *_ in matcher.scan(" ".join(words).encode())[1]
        ]
        assert actual == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), words


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Café -- Mozila  Public\nLicence, v2"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    (notice,) = row.notices
    assert text[notice.start : notice.end] == "Mozila  Public\nLicence"
    assert (notice.label, notice.edits, notice.word) == ("mpl", 2, 2)
    assert notice.score == pytest.approx(1 - 2 / 22)


def test_accepts_empty_input_and_rejects_invalid_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("x", "abc", 2)])
