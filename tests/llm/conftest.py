import pytest
from pyspark.sql import SparkSession

from sitetally.llm.session import configure_session


@pytest.fixture(scope="session")
def spark(spark) -> SparkSession:
    """Create a separate session for the corpus tests, so that their config does not leak into other tests."""
    return configure_session(spark.newSession())
