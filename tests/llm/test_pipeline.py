"""Tests for the corpus pipeline. All data, including toxic text and access keys, is synthetic."""

import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from tests.llm.samples import CONFLICTING_COLUMNS, prose

BENCHMARK_QUESTION = (
    "which of these twelve words would any careful reader of riddles choose first"
)


def write_corpus(
    directory, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        records = [dict(zip(column_types, row, strict=False)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(column_types))
        parquet.write_table(table, directory / f"{name}.parquet")

    long_type, string_type = pa.int64(), pa.string()
    extra_columns = dict.fromkeys(["lang", "source", *CONFLICTING_COLUMNS], string_type)
    write_table(
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        n_chars=long_type,
        **extra_columns,
    )
    write_table("labels", labels, doc_id=long_type, toxic=pa.int32())
    write_table("benchmark", items, item_id=long_type, text=string_type)
    return str(directory)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
