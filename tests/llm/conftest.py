"""Reduce shuffle partitions for these tests, since the corpus operators run many small jobs."""

import pytest

from tidemark.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
