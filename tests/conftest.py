import os

import pytest
from pyspark.sql import SparkSession

from samefolk.operators import components, evaluation, pooling
from samefolk.runtime import skew
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use an unusual session time zone to catch results that incorrectly depend on it.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def lower_skew_thresholds(patch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the skew-handling code paths."""
    patch.setattr(skew, "PROBE_FRACTION", 1.0)
    patch.setattr(skew, "UNPROBED_BYTES", 0)
    patch.setattr(skew, "HOT_GROUP_ROWS", 4)
    patch.setattr(skew, "TILE_ROWS", 3)
    patch.setattr(components, "EDGES_IN_MEMORY", 100)
    patch.setattr(evaluation, "PAIRS_PER_ENTITY", 4)
    patch.setattr(pooling, "MAX_COMBINATIONS", 3)


@pytest.fixture
def small_is_hot(monkeypatch):
    lower_skew_thresholds(monkeypatch)
