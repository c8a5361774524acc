import pytest

from hazeline.llm.languages import identify_languages, train_languages
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_df, prose, to_multiset

# Synthetic languages, two of which share most of their letters.
ALPHABETS = {"aa": "abdeiklmnost", "bb": "aefghiklmnru", "cc": "αβγδεικλμνοσ"}
LABELLED_SCHEMA = "lang STRING, text STRING"


def generate_text(seed: int, **n_words: int) -> str:
    return " ".join(
        w for lang, n in n_words.items() for w in prose(seed, n, ALPHABETS[lang], 500)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, **{lang: 80}))
        for lang in ALPHABETS
        for seed in range(20)
    ]
    rows += [
        (None, "no language"),
        ("aa", None),
        ("aa", ""),
        ("digits", "123"),
        rows[0],
    ]
    return train_languages(make_df(spark, rows, LABELLED_SCHEMA))


def test_identifies_held_out_monolingual_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    expected = {n: model.languages[n % 3] for n in range(100, 250)}
    rows = [
        (n, generate_text(n, **{lang: n - 92}).upper()) for n, lang in expected.items()
    ]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert {row.doc_id: row.lang_pred for row in actual} == expected
    assert all(len(row.mixture) == 1 and 0.9 < row.score <= 1 for row in actual)


def test_estimates_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"bb": 140, "aa": 60},
        {"aa": 30, "cc": 50, "bb": 20},
        {"aa": 500, "cc": 99_500},
    ]
    rows = [
        (n, generate_text(300, **word_counts))
        for n, word_counts in enumerate([*mixtures, {"aa": 99, "cc": 1}])
    ]
    actual = {
        r.doc_id: r for r in identify_languages(documents(spark, rows), model).collect()
    }
    for n, word_counts in enumerate(mixtures):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(actual[n].mixture) == pytest.approx(proportions, abs=0.04)
        assert actual[n].lang_pred == max(word_counts, key=word_counts.get)
    assert dict(actual[3].mixture) == {"aa": 1.0}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 € ² 😀 \u0301 Ⅷ"), (2, "漢"), (3, "«7x»")]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset(
        (r.doc_id, r.lang_pred == "und", r.score == 0) for r in actual
    ) == to_multiset(
        (n, n in (1, 9001, 9002, 9003), n in (1, 9001, 9002, 9003)) for n, _ in rows
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_handles_tied_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "same words")])
    for rows, expected in [
        ([("y", "same words"), ("x", "same words")], ("x", 0.5)),
        ([("y", "other")], ("y", 1.0)),
        ([], ("und", 0.0)),
    ]:
        row = identify_languages(
            docs_df, train_languages(make_df(spark, rows, LABELLED_SCHEMA))
        ).first()
        assert (row.lang_pred, row.score) == expected
