"""Find the connected components of an edge list and group sites connected by shared stations.

Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), where the number of iterations grows logarithmically with path length. Each edge
is a row ``(high, low)`` with ``high > low``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.operators.salting import with_salted_aggregates
from lidowatch.operators.shaping import rows_of
from lidowatch.sinks.workspace import Stage, materialize, scratch_tables

_EDGE_SCHEMA = "high bigint, low bigint"


def _combine_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch, connecting each node directly to its lowest reachable node."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([batch["high"], batch["low"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[root][is_non_root]}
            )

    return edges.mapInArrow(combine, _EDGE_SCHEMA)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        rows_of([{"node": high, "other": low}, {"node": low, "other": high}])
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree (``links``) and the ``lowest`` ID among itself and its neighbours."""
    lowest = F.min(F.least("node", "other")).alias("lowest")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), lowest)
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    return edges.join(neighbourhoods, F.col("low") == F.col("node")).selectExpr(
        "high", "lowest as low"
    )


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    edges_with_min = edges.join(
        stage(edges.groupBy("high").agg(F.min("low").alias("lowest"))), "high"
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def find_connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return one edge from each non-root node to its component's root, the node with the lowest ID.

    ``stage`` materialises each step, so the result is valid only while the caller's scratch tables exist.
    Adjacency lists are never collected: minima are aggregated and joined back, which lets Spark split
    skewed joins on high-degree nodes.
    """
    # Connected nodes tend to have nearby IDs, so sorting often puts entire paths in the same batch.
    sorted_edges = edges.repartitionByRange("high", "low").sortWithinPartitions("high")
    edges = stage(_combine_batches(sorted_edges))
    # The graph has converged to stars once every node with a lower neighbour has degree 1.
    while (
        _aggregate_neighbourhoods(edges).filter("lowest < node and links > 1").count()
    ):
        edges = stage(
            _small_star(
                stage(_large_star(edges, stage(_aggregate_neighbourhoods(edges)))),
                stage,
            )
        )
    return edges


def find_station_groups(sites: DataFrame, series_config: DataFrame) -> DataFrame:
    """Group sites that are connected, directly or transitively, by shared gauge stations.

    Each site gets an edge only to the lowest site ID at each of its stations, which avoids all-pairs edges.
    """
    site_id = F.col("site_id")
    first_site = F.col("first_site")
    site_stations = (
        series_config.select("site_id", "station")
        .distinct()
        .join(sites, "site_id", "left_semi")
    )
    with scratch_tables(sites.sparkSession) as stage:
        site_stations = stage(
            with_salted_aggregates(
                site_stations, "station", "site_id", first_site=(F.min, site_id)
            )
        )
        edges = site_stations.filter(site_id != first_site).select(
            site_id.alias("high"), first_site.alias("low")
        )
        # Count each station only once, at its lowest site ID.
        station_counts = (
            site_stations.filter(site_id == first_site)
            .groupBy("site_id")
            .agg(F.count("*").alias("stations"))
        )
        members = materialize(
            sites.join(
                find_connected_components(edges, stage).withColumnRenamed(
                    "high", "site_id"
                ),
                "site_id",
                "left",
            )
            .join(station_counts, "site_id", "left")
            .selectExpr(
                "site_id",
                "coalesce(low, site_id) as group_id",
                "zeroifnull(stations) as stations",
            ),
            "station-groups",
        )
    with_group_sizes = with_salted_aggregates(
        members,
        "group_id",
        "site_id",
        group_sites=(F.sum, F.lit(1)),
        group_stations=(F.sum, "stations"),
    )
    return with_group_sizes.select(
        "site_id", "group_id", "group_sites", "group_stations"
    )
