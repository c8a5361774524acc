"""Check the corpus queries on full tables against reference SQL or the tables' ground truth."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

from hazeline.llm import queries, sql
from hazeline.llm.corpus import read_corpus, get_tokenizer_path
from tests.compare import assert_same_table

SQL_BY_QUERY = {
    queries.exact_top_k: sql.HIGHEST_INNER_PRODUCTS_SQL,
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_OVERLAP_SQL,
}

pytestmark = pytest.mark.whole_snapshot


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(snapshot) -> dict[int, str]:
    table = parquet.read_table(f"{snapshot}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_brute_force_sql(spark, snapshot, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.register(
                table, parquet.read_table(f"{snapshot}/{table}.parquet")
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_table(query(spark, snapshot).toArrow(), expected)


def test_shards_are_contiguous_and_balanced(spark, snapshot, texts):
    actual = queries.shuffled_shards(spark, snapshot).collect()
    assert sorted(row.slot * 8 + row.shard for row in actual) == list(range(len(texts)))
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_token_digests_match_reference_tokenizer(spark, snapshot, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded.encode())))
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, snapshot).collect()))
        == expected
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, snapshots):
    corpus_path = str(snapshots / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_path).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, corpus_path, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.8
    )


def test_license_labels_include_exact_name_matches(spark, snapshot, texts):
    name_pattern = re.compile(
        r"\b(?:mit|apache|general\W+public)\W+license\b", re.IGNORECASE
    )
    for row in queries.license_notices(spark, snapshot).collect():
        assert row.n_base == len(name_pattern.findall(texts[row.doc_id]))
        assert (row.first_word is None) == (row.base_labels == "") == (row.n_base == 0)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0.8) == bool(row.labels)


def test_language_accuracy_on_held_out_documents(spark, snapshot):
    predictions_df = queries.language_mixtures(spark, snapshot).filter("held_out")
    labelled_df = predictions_df.join(read_corpus(spark, snapshot), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_main_text_matches_article_element(spark, snapshot):
    expected = {}
    for page in parquet.read_table(f"{snapshot}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
    assert (
        dict(queries.main_text(spark, snapshot).select("page_id", "text").collect())
        == expected
    )
