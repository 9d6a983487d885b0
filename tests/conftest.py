"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from hitmill.session import MAX_BROADCAST_BYTES_SETTING, build_session, session_settings
from tests.awkward_tables import write_awkward_tables, write_empty_tables

pytest.register_assert_rewrite("tests.comparing")

# Every example runs a Spark job, so prefer a few large examples to many small ones.
hypothesis.settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "salted"])
def each_join_strategy(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test once with default settings and once with broadcast joins disabled."""
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings if request.param == "salted" else {}):
        yield


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Path:
    """Return the directory of each dataset that every query is tested against."""
    if request.param == "sample":
        return data_root / "sf0.01"
    write_tables = (
        write_awkward_tables if request.param == "awkward" else write_empty_tables
    )
    return write_tables(tmp_path_factory.mktemp(request.param))
