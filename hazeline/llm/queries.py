"""Queries that run each corpus operator on a full table and report counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.corpus import (
    in_fold,
    train_toxicity_from_labels,
    read_corpus,
    get_tokenizer_path,
    is_toxicity_holdout,
)
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.languages import identify_languages, train_languages
from hazeline.llm.licenses import LICENSE_NAMES, scan_licenses
from hazeline.llm.minhash import SimilarityConfig
from hazeline.llm.near_duplicates import near_duplicate_groups
from hazeline.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from hazeline.llm.sharding import assign_shards
from hazeline.llm.templates import extract_articles
from hazeline.llm.top_k import quantise, top_k
from hazeline.llm.toxicity import THRESHOLD, score_toxicity


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by integer inner product."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards, balanced by row count."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    summaries = read_corpus(spark, sf_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(summaries, shards=8).select(
        *summaries.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents using an 80% Jaccard similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, sf_dir), SimilarityConfig(shingle_words=4)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams from benchmark items."""
    matches = find_contamination(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_corpus(spark, sf_dir), get_tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the corpus from training."""
    docs = read_corpus(spark, sf_dir)
    model = train_toxicity_from_labels(docs, read_corpus(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license name positions, detected labels and highest notice score."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    name_matches = F.filter(
        "notices", lambda match: match["notice"] < len(LICENSE_NAMES)
    )
    return scan_licenses(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def language_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's primary language and all languages it contains.

    A third of the corpus is held out from training.
    """
    docs = read_corpus(spark, sf_dir)
    held_out = in_fold(1, 3)
    return identify_languages(docs, train_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length in code points."""
    articles = extract_articles(read_corpus(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
