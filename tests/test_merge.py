"""Tests for the three merge strategies, using the same stored and incoming tables."""

import pytest
from pyspark.sql.functions import lit

from lidowatch.operators.merge import insert_if_absent, overlay_columns, upsert
from tests.comparing import rows


@pytest.fixture
def stored(spark):
    return (
        spark.sql("values (1, 10), (2, null), (3, 30), (4, 40)")
        .toDF("day", "value")
        .withColumn("site_id", lit(1))
    )


@pytest.fixture
def incoming(spark):
    updates_df = spark.sql("values (2, 21, 1), (3, null, 2), (4, 41, 3), (5, 51, 4)")
    return updates_df.toDF("day", "value", "seq").withColumn("site_id", lit(1))


def test_insert_if_absent_preserves_existing_rows(stored, incoming):
    assert dict(rows(insert_if_absent(stored, incoming, ["day"]), "day", "value")) == {
        1: 10,
        2: None,
        3: 30,
        4: 40,
        5: 51,
    }


def test_upsert_replaces_matching_rows_and_inserts_new_rows(stored, incoming):
    merged_df = upsert(stored, incoming, ["day"], "seq")
    assert dict(rows(merged_df, "day", "value")) == {
        1: 10,
        2: 21,
        3: None,
        4: 41,
        5: 51,
    }


def test_overlay_columns_overwrites_entire_column(stored, incoming):
    assert dict(rows(overlay_columns(stored, incoming), "day", "value")) == {
        1: None,
        2: 21,
        3: None,
        4: 41,
    }
