"""Helpers for a corpus: a directory of documents and related tables, each ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.toxicity import ToxicityModel, train_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def get_tokenizer_path(
    name: str = WORD_TOKENIZER, tokenizer_dir: str | None = None
) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out for toxicity evaluation."""
    return in_fold(2, 4)


def train_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents outside the holdout set.

    This is positive-unlabeled learning: toxic labels supply the positive examples, and the fraction
    of labels that are toxic is the class prior. No document is passed as a labeled negative.
    """
    train_labels = labels.filter(F.col("doc_id").isNotNull() & ~is_toxicity_holdout())
    is_toxic = F.col("toxic") == 1
    prior = train_labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity(
        docs.filter(~is_toxicity_holdout()), train_labels.filter(is_toxic), prior
    )
