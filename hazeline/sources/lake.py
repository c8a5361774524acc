"""The data lake layers of one deployment, under a common root directory or bucket."""

from pyspark.sql import SparkSession

from hazeline.sources.exchanges import ExchangeLog
from hazeline.sources.files import Folder
from hazeline.sources.processed import ProcessedLayer
from hazeline.sources.quarantine import Quarantine
from hazeline.sources.raw import RawLayer
from hazeline.sources.run_log import RunLog
from hazeline.sources.table import SITE_BUCKETS
from hazeline.sources.warehouse import Warehouse


class Lake:
    """Defines each layer's path in one place, so readers and writers use the same location.

    If ``table_name`` (``schema.table``) is set, the warehouse table is also registered in the
    catalog. ``site_buckets`` applies only to a new table. ``raw_options`` are passed to ``RawLayer``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str | None = None,
        site_buckets: int = SITE_BUCKETS,
        **raw_options: bool,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.raw = RawLayer(spark, self.folder / "raw", **raw_options)
        self.processed = ProcessedLayer(spark, self.folder / "processed")
        self.warehouse = Warehouse(
            spark, self.folder / "warehouse", table_name, site_buckets
        )
        self.quarantine = Quarantine(spark, self.folder / "quarantine")
        self.run_log = RunLog(spark, self.folder / "run_log")
        self.exchanges = ExchangeLog(spark, self.folder / "exchanges")
