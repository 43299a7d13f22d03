import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sitetally.session import build_session
from sitetally.sinks.folders import Folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A join with missing join keys must fail instead of producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with DST transitions; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("sitetally-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 to sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "target"))
