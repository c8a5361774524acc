"""SparkSession factory and default configuration for hazeline jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hazeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session; master and resources come from ``settings`` or spark-submit."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
