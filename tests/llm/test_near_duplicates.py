import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import near_duplicates
from hazeline.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from hazeline.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    to_multiset,
)


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    group_ids = list(range(len(rows)))
    for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            x
            and group_ids[a] != group_ids[b]
            and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
        ):
            group_ids = [group_ids[a] if g == group_ids[b] else g for g in group_ids]
    results = []
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            i
            for (i, _), g in zip(rows, group_ids, strict=True)
            if g == group_ids[index]
        ]
        min_id = min((i for i in member_ids if i is not None), default=None)
        results.append(
            (
                doc_id,
                len(shingle_sets[index]),
                min_id,
                doc_id is not None and doc_id == min_id,
            )
        )
    return results


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    word_lists = [prose(seed, 60) for seed in range(30)]
    # Variants near the similarity threshold, a transitive chain with disjoint endpoints,
    # and a passage shared by many documents.
    word_lists += [
        apply_random_edits(prose(100, 120), rng.randint(0, 5), rng) for _ in range(80)
    ]
    word_lists += [prose(101, 400)[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [
        prose(200 + n, rng.randint(1, 30)) + prose(102, 60) for n in range(60)
    ]
    word_lists += [prose(103, 50_000), apply_random_edits(prose(103, 50_000), 20, rng)]
    texts = [" ".join(words) for words in word_lists]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [
        "Two Words",
        "two\x0bwords ",
        "two\xa0words",
        "É",
        "é",
        "A TEXT without an id",
    ]
    return [
        *zip(rng.sample(range(-50, 900), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 30_000])
def test_groups_match_brute_force(spark, rows, block_bytes):
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(4), block_bytes
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force_near_duplicates(rows, 4)
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    words = prose(1, 100)
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[1:])),
        (None, " ".join(words)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        {rows[1], *EDGE_CASE_ROWS}
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    rows = [
        (1, "one text twice"),
        (2, "One text twice"),
        (3, "another text"),
        (4, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_large_near_duplicate_group_is_split_across_tasks(spark, monkeypatch):
    original_link = near_duplicates._link
    tile_sizes = []

    def link_spy(tiles_df, *args):
        tile_sizes.extend(n for _, n in tiles_df.groupBy("tile").count().collect())
        return original_link(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    text = " ".join(prose(1, 100))
    groups_df = near_duplicate_groups(
        documents(spark, [(n, f"{text} {n}") for n in range(800)])
    )
    assert to_multiset(groups_df.select("component_id").collect()) == {(0,): 800}
    assert max(tile_sizes) <= 800 / 8


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_minhash_match_counts_follow_binomial_distribution():
    words = [[f"{pair}w{n}" for n in range(50)] for pair in range(2000)]
    text_arrays = [
        pa.array([" ".join(w[span]) for w in words])
        for span in (slice(45), slice(5, 50))
    ]
    left, right = (
        compute_signatures(compute_shingle_sets(texts, 1), 128) for texts in text_arrays
    )
    matches = np.count_nonzero(left == right, axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert matches.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.06)
    assert matches.min() > SimilarityConfig().min_matches
