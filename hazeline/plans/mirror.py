"""Keep a replica of the keyed table, such as a dashboard database, in sync with its source."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.calendar import distinct_days
from hazeline.operators.series import with_local_date
from hazeline.plans.targets import KeyedTable
from hazeline.schema import READING_COLUMNS


def sync_dates(
    dates: Collection[date], source: KeyedTable, replica: KeyedTable
) -> DataFrame:
    """Overwrite the given dates where the replica is out of sync, and return the comparison.

    Either table can be backed by Parquet or a database, so this also migrates between the two.
    """
    replica.ensure()
    comparison = checkpoint(
        compare_dates(source.read_dates(dates), replica.read_dates(dates))
    )
    stale_dates = distinct_days(comparison.filter("differs"), "local_date")
    if stale_dates:
        replica.copy_dates(source.read_dates(stale_dates), stale_dates)
    return comparison


def compare_dates(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each table's row count per date, with a ``differs`` flag for content mismatches.

    Each date is aggregated to an order-independent checksum, so no readings are shuffled.
    """
    # Spark's hash skips nulls, so include a bitmask of the null columns.
    null_bits = [
        f"shiftleft(int(isnull({name})), {i})" for i, name in enumerate(READING_COLUMNS)
    ]
    row_hash = F.xxhash64(*READING_COLUMNS, F.expr(" | ".join(null_bits)))

    def checksum(readings: DataFrame, side: str) -> DataFrame:
        by_date = with_local_date(readings).groupBy("local_date")
        return by_date.agg(
            F.count("*").alias(f"n_{side}"), F.bit_xor(row_hash).alias(side)
        )

    joined = checksum(source, "source").join(
        checksum(replica, "copy"), "local_date", "full"
    )
    differs = F.expr("NOT source <=> copy AS differs")
    return joined.select("local_date", "n_source", "n_copy", differs).fillna(0)
