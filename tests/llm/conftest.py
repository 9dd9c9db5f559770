import pytest

from tests.llm.support import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames with sequential ids from 0 and up to three partitions."""
    return lambda texts: frame(DOCUMENT_SCHEMA, list(enumerate(texts))).coalesce(3)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and partitions span several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
