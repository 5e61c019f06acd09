import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parcelflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parcelflow-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_root() -> str:
    """The smallest shipped scale of the feed tables."""
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Feeds with extra nulls, repeated rows and repeated keys, when shipped."""
    for candidate in (_data_root() / "odd", _data_root().parent / "odd"):
        if candidate.exists():
            return str(candidate)
    pytest.skip("no odd-row copy of the feeds next to the scales")
