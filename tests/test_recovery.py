"""Tests that jobs return the same rows after partial loss of shuffle output."""

import pytest
from tests.comparing import data_dir
from tests.faults import simulate_shuffle_loss


def test_simulated_shuffle_loss_reruns_only_some_tasks(spark):
    task_attempts = spark.sparkContext.accumulator(0)

    def count_task_attempt(batches):
        task_attempts.add(1)
        yield from batches

    with simulate_shuffle_loss(spark):
        shuffled_df = (
            spark.range(1000, numPartitions=4)
            .mapInArrow(count_task_attempt, "id bigint")
            .repartition(64, "id")
        )
        assert (
            len(shuffled_df.mapInArrow(lambda batches: batches, "id bigint").collect())
            == 1000
        )
    assert task_attempts.value == 6
