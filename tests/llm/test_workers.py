import pyarrow as pa
import pytest

from hazeline.llm import bpe
from hazeline.llm.corpus import get_tokenizer_path
from hazeline.llm.workers import BATCH_BYTES, limit_arrow_batch_size
from tests.llm.samples import documents

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_encode_limits_session_arrow_batch_size_without_truncating_text(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    bpe.encode(documents(spark, [(1, "a few words")]), get_tokenizer_path())
    texts_df = spark.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size LONG").collect()
    ]
    assert sum(sizes) == 10_000_000
    assert max(sizes) <= BATCH_BYTES + 100_000


def test_preserves_user_configured_batch_size(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
