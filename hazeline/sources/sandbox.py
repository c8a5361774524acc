"""An isolated data lake in shared storage, for testing jobs against a snapshot."""

from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from hazeline.lineage import Scratch
from hazeline.operators.calendar import distinct_days
from hazeline.sources.files import run_concurrently
from hazeline.sources.lake import Lake
from hazeline.sources.snapshot import read_table
from hazeline.sources.warehouse import Warehouse


class Sandbox(Lake):
    """A new lake seeded with row-for-row copies of the snapshot's ``tables``.

    The snapshot is never modified. The directory is not deleted, as results are read from it.
    Copied documents may contain NaN; disable ``non_finite`` to land real API responses.
    Batch jobs overwrite whole dates, so only streaming jobs need more than one site bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: str,
        *tables: str,
        non_finite: bool = True,
        site_buckets: int = 1,
    ):
        self.snapshot = snapshot
        self.scratch = Scratch(spark, "sandbox")
        super().__init__(
            spark,
            self.scratch.path,
            None,
            site_buckets,
            non_finite=non_finite,
            compressed=True,
        )
        self._writing_runs = Lock()
        run_concurrently(spark, self._copy, tables)

    def table(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.snapshot, name)

    def days_of(self, *names: str) -> list[date]:
        """Return the distinct batch days across the named snapshot tables."""
        day_dfs = [self.table(name).select("batch_day") for name in names]
        return distinct_days(reduce(DataFrame.union, day_dfs))

    def catalogued_warehouse(self) -> Warehouse:
        """Return the warehouse with a catalog name, in a new schema located inside the sandbox."""
        schema = self.scratch.name.replace("-", "_")
        self.spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {{path}}", path=self.folder / "schema"
        )
        return Warehouse(
            self.spark, self.warehouse.table.folder.path, f"{schema}.air_quality"
        )

    def _copy(self, name: str) -> None:
        writers = {
            "raw_documents": self.raw.write_documents,
            "processed_readings": self._copy_runs,
            "drifted_readings": self._copy_runs,
            "warehouse_readings": self.warehouse.restore,
            "run_log": self.run_log.append,
        }
        writers[name](self.table(name))

    def _copy_runs(self, df: DataFrame) -> None:
        with self._writing_runs:
            self.processed.append_runs(df)
