import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from hazeline.session import build_session
from hazeline.sources.lake import Lake
from tests.awkward import generate_edge_case_tables, write_snapshot

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Start the SparkSession and JVM in a time zone with different DST transitions.

    Results must not depend on this time zone.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    time_zone = "America/New_York"
    session = build_session(
        "hazeline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -Duser.timezone={time_zone}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(spark, tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["snapshot", "awkward_snapshot"])
def any_snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
