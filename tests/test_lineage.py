from pathlib import Path
from types import SimpleNamespace

import pytest

from hazeline.lineage import Scratch, checkpoint, get_checkpoint_dir


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_checkpoint_is_readable_after_scratch_dir_cleanup(spark):
    with Scratch(spark) as scratch:
        checkpointed_df = checkpoint(scratch.keep(spark.range(5)))
        assert Path(scratch.path).parent == Path(get_checkpoint_dir(spark))
    assert not scratch.exists()
    assert checkpointed_df.count() == 5
