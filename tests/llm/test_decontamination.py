import random
import re

import pytest

from hazeline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_df, prose, to_multiset

ITEM_SCHEMA = "item_id LONG, text STRING"


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), ngram_size)
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)} - {()}
        for start in range(len(words) - n + 1):
            if words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize("size", [10, 6])
def test_ngram_overlap_matches_brute_force(spark, size):
    rng = random.Random(size)
    # A vocabulary of two or three words produces many equal hashes and near misses.
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 25)))) for n in range(12)]
    passage = prose(1, 40)
    items += [
        (20, " ".join(passage)),
        (20, "É, ça!"),
        (21, "ZED"),
        (22, "..."),
        (23, None),
    ]
    items += [(None, "the same row"), (24, "a " * 30), (24, "a " * 30)]
    rows = [
        (n, " ".join(rng.choices("aabbc", k=rng.randint(0, 90)))) for n in range(150)
    ]
    rows += [(200 + n, ", ".join(passage[n : n + 2 * n]).upper()) for n in range(12)]
    rows += [
        (300, "É ça zed"),
        (301, "é ça"),
        (302, " ".join(prose(2, 40_000) + passage[-10:])),
    ]
    rows += EDGE_CASE_ROWS

    actual = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEM_SCHEMA), size
    ).collect()
    assert to_multiset(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [w for s in r.spans for w in range(*s)],
            r["items"],
        )
        for r in actual
    ) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, size)) for doc_id, text in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, "Two texts")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        EDGE_CASE_ROWS[:-1]
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    actual = find_contamination(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert [(row.n_hit, row["items"]) for row in actual] == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
