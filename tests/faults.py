"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister every second map output of each completed shuffle, and yield the affected shuffle ids.

    Only the lost outputs are recomputed, so a nondeterministic task corrupts the result.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_server_id = context.env().blockManager().shuffleServerId()
    baseline_id = context.newShuffleId()
    affected_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.005):
            registered_ids = {
                int(shuffle_id)
                for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
            }
            for shuffle_id in (
                shuffle_id
                for shuffle_id in registered_ids - affected_ids
                if shuffle_id > baseline_id
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    for map_index in range(0, status.get().numAvailableMapOutputs(), 2):
                        status.get().removeMapOutput(map_index, shuffle_server_id)
                    tracker.incrementEpoch()
                    affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()
