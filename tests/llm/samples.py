"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hazeline.lineage import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row node label position word score count size host blocks spans items secrets notices"
    " toxic n_words packed rare rank block mixture safe"
).split()

# Null, empty and whitespace-only text, a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (9004, "the same row comes twice"),
    (9004, "the same row comes twice"),
    (9005, "one id"),
    (9005, "with two texts"),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    df = create_local_dataframe(spark, rows, DataType.fromDDL(schema)).repartition(3)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id LONG, text STRING")


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu", kinds: int = 2000
) -> list:
    """Sample words from a synthetic vocabulary of `kinds` entries, determined by the alphabet."""
    rng = random.Random(alphabet)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(kinds)
    ]
    return random.Random(seed).choices(vocabulary, k=n_words)


def to_multiset(rows: Iterable) -> Counter:
    """Return the rows as a multiset, with lists converted to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
