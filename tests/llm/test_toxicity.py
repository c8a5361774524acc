"""The insults in this file are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.corpus import train_toxicity_from_labels, is_toxicity_holdout
from hazeline.llm.toxicity import (
    THRESHOLD,
    _minimise_risk,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_df, prose, to_multiset

INSULTS = ["zyxxer", "Zyxxling", "wozzq", "jyvvx", "qqwyz"]


def generate_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = prose(seed, rng.randint(30, 150), kinds=300) + rng.choices(
        INSULTS, k=3 * toxic
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a 20% toxic corpus, plus many duplicates of one toxic document with rare benign words."""
    rows = [(n, generate_text(n, n % 5 == 0)) for n in range(900)]
    rows += [
        (n, generate_text(0, True) + " garden gnome polish")
        for n in range(900, 1200, 5)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(
        corpus, corpus.filter("doc_id % 15 = 0"), prior=0.25, max_examples=600
    )


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    rows = [(n, generate_text(n, n % 2 == 1)) for n in range(5000, 5200)]
    scores = dict(score_toxicity(documents(spark, rows), model).collect())
    assert sum((score >= THRESHOLD) == n % 2 for n, score in scores.items()) >= 198


def test_benign_words_in_duplicated_document_do_not_become_features(spark, model):
    docs_df = documents(spark, [(1, "garden gnome polish"), (2, "")])
    scores = dict(score_toxicity(docs_df, model).collect())
    assert scores[1] == scores[2] < THRESHOLD


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices("jqvwxyz", k=9)) for _ in range(1200)]

    def make_text(seed: int, *extra_words: str) -> str:
        words = prose(seed, 10, kinds=100)
        return " ".join([*words[:5], *extra_words, *words[5:]])

    toxic_rows = [(n, make_text(n, insults[n % 1200])) for n in range(9600)]
    train_df = documents(
        spark, toxic_rows + [(n, make_text(n)) for n in range(9600, 48_000)]
    )
    large_vocab_model = train_toxicity(
        train_df, train_df.filter("doc_id < 9600"), prior=0.2
    )
    test_rows = [(n, make_text(50_000 + n, insult)) for n, insult in enumerate(insults)]
    test_rows += [(n, make_text(50_000 + n)) for n in range(1200, 1300)]
    non_toxic_rows = drop_toxic(
        documents(spark, test_rows), large_vocab_model
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == list(range(1200, 1300))


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = " ".join(prose(1, 200_000, kinds=300))
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, long_text), (2, long_text + " zyxxer wozzq" * 2000)],
    )
    result_df = drop_toxic(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text").collect()) == to_multiset(
        [*EDGE_CASE_ROWS, (1, long_text)]
    )


def test_holdout_labels_do_not_affect_training(spark, corpus):
    label_expr = "int(doc_id % 5 = 0)"
    split_df = corpus.withColumn("held_out", is_toxicity_holdout())
    baseline_model, flipped_model = (
        train_toxicity_from_labels(
            corpus, split_df.selectExpr("doc_id", f"{toxic} AS toxic")
        )
        for toxic in (label_expr, f"IF(held_out, 1 - {label_expr}, {label_expr})")
    )
    assert baseline_model.cues.size and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


def test_model_without_positive_examples_flags_no_documents(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    labels_df = make_df(
        spark, [(None, 1), (9002, None), (9003, 0)], "doc_id LONG, toxic INT"
    )
    assert drop_toxic(
        docs_df, train_toxicity_from_labels(docs_df, labels_df)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        score_toxicity(empty_df, train_toxicity(empty_df, empty_df, 0.1)).collect()
        == []
    )


def test_class_prior_prevents_treating_unlabelled_positives_as_negative():
    has_feature = np.arange(1000) < 200
    examples = pa.table(
        {
            "cues": [[0] * int(flag) for flag in has_feature],
            "values": [[1.0] * int(flag) for flag in has_feature],
            "positive": np.arange(1000) < 10,
            "unlabelled": np.ones(1000, bool),
        }
    )
    (weight,), bias = _minimise_risk(examples, 1, prior=0.2)
    assert bias < -3 and weight + bias > 3
    (weight,), bias = _minimise_risk(examples, 1, prior=0.01)
    assert weight + bias < 0
