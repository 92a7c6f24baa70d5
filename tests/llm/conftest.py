"""Spark settings that make small inputs cross the same batch and partition boundaries as a large corpus."""

import pytest

from lidowatch.session import temporary_settings


@pytest.fixture
def tiny_batches(spark):
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        yield
