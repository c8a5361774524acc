"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Documents with null or empty text pass every filter and produce no tokens, long texts are not
truncated, and empty input produces empty output. Rows with the same id and text are deduplicated
in the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.corpus import (
    train_toxicity_from_labels,
    read_corpus,
    get_tokenizer_path,
)
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.frames import Workspace
from hazeline.llm.near_duplicates import drop_near_duplicates
from hazeline.llm.secret_scan import redact, secret_spans
from hazeline.llm.toxicity import drop_toxic
from hazeline.llm.workers import limit_arrow_batch_size


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the corpus labels.

    All documents are kept if none of them is a confirmed toxic example.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, train_toxicity_from_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id (nulls last) per cluster, linked at 80% five-word shingle similarity."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``, leaving other rows unchanged."""
    text = F.col("text").cast("string")
    safe_text = F.col("safe")
    redacted_text = redact(text, secret_spans(text))
    scanned_df = docs.select(F.struct("*").alias("row"), redacted_text.alias("safe"))
    row = F.col("row").withField("text", safe_text)
    if "n_chars" in docs.columns:
        length = F.when(safe_text != F.col("row.text"), F.length(safe_text)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return scanned_df.select(F.inline(F.array(row)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text."""
    tokens_df = bpe.round_trip(docs, get_tokenizer_path())
    return tokens_df.selectExpr(
        "doc_id", "bigint(size(ids)) n_tokens", "ids token_ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet.

    Files are written under ``spark.checkpoint.dir``. Intermediate files are deleted; the final
    stage's files are kept because the returned DataFrame reads from them.
    """
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark, last_name).keep(last_stage(spark, docs, sf_dir))
