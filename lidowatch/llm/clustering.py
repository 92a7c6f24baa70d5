"""Lloyd's k-means on integer-quantized embeddings, so results do not depend on partitioning or task retries.

Each iteration broadcasts a new vantage-point tree of the centroids. Tasks search the tree and compute partial sums
per cluster, so the vectors are never shuffled and a task's output does not grow with the number of vectors per cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.llm.corpus import staging_tables
from lidowatch.llm.texts import is_run_start
from lidowatch.llm.vantage_tree import VantageTree, to_integer_array
from lidowatch.operators.shaping import empty_table
from lidowatch.sinks.workspace import materialize

# Centroids are broadcast and collected to the driver, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 2**22
_ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CLUSTERS_SCHEMA = "cluster int, centroid array<string>, vectors bigint, inertia bigint"
_DIGIT_BITS = 32


def _prepare_vectors(
    embeddings_df: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    """Return ``vec_id`` and the scaled ``vector``, dropping rows that are invalid for clustering."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    df = embeddings_df.select(
        F.col("vec_id").cast("bigint"), scaled.alias("vector")
    ).dropna()
    return df.filter(
        (F.size("vector") == dimensions)
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
    )


def _to_point_matrix(vectors: pa.Array) -> np.ndarray:
    return to_integer_array(
        np.floor(vectors.flatten().to_numpy()).reshape(len(vectors), -1)
    )


def _broadcast_tree(spark: SparkSession, centroids: np.ndarray) -> Broadcast:
    """Broadcast the centroid tree as plain arrays, which executors can deserialize without this package."""
    return spark.sparkContext.broadcast(tuple(VantageTree.over(centroids)))


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-cluster sums and counts as signed base-2**32 digits, which Spark sums without overflow."""
    tree = VantageTree(*shared.value)
    totals = np.zeros((len(tree.points), tree.points.shape[1] + 1), object)
    for batch in batches:
        points = _to_point_matrix(batch["vector"])
        cluster_ids = tree.search(points)[0]
        order = np.argsort(cluster_ids)
        group_starts = np.flatnonzero(is_run_start(cluster_ids[order]))
        points_with_count = np.hstack([points[order], np.ones_like(points[:, :1])])
        totals[cluster_ids[order][group_starts]] += np.add.reduceat(
            points_with_count, group_starts
        ).astype(object)
    signs = np.sign(totals.ravel())
    remaining = np.abs(totals.ravel())
    place = 0
    while len(flat_indices := np.flatnonzero(remaining)):
        digits = (
            signs[flat_indices] * (remaining[flat_indices] % 2**_DIGIT_BITS)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "place": np.full(len(flat_indices), place),
                "digit": digits,
            }
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1


def _update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    broadcast_tree = _broadcast_tree(vectors_df.sparkSession, centroids)
    digits_df = vectors_df.select("vector").mapInArrow(
        partial(_compute_partial_sums, shared=broadcast_tree),
        "cell long, place long, digit long",
    )
    digit_sums = digits_df.groupBy("cell", "place").sum("digit").toArrow()
    broadcast_tree.unpersist()
    flat_indices, places, sums = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    np.add.at(
        totals.ravel(),
        flat_indices,
        sums.astype(object) << (_DIGIT_BITS * places).astype(object),
    )
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster_ids, squared_distances = VantageTree(*shared.value).search(
            _to_point_matrix(batch["vector"])
        )
        overflow_mask = squared_distances > np.iinfo(np.int64).max
        distances = pa.array(
            np.where(overflow_mask, 0, squared_distances).astype(np.int64),
            mask=overflow_mask,
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": cluster_ids.astype(np.int32),
                "distance": distances,
            }
        )


def cluster_embeddings(
    embeddings_df: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments (``vec_id``, ``cluster``, squared ``distance``) and each cluster's centroid and totals.

    Each component x of ``embedding`` is quantized to floor(``scale`` * x). Centroids are initialized to the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns every vector to its nearest centroid,
    breaking ties by lowest cluster ID, and updates each centroid to the floor of its cluster's mean. Empty clusters
    keep their centroid. A final pass then reassigns all vectors. A ``centroid`` is an array of base-10 integer strings,
    since it is exact at any magnitude. A ``distance`` or a cluster's ``inertia`` that overflows 64 bits is null.

    A row is dropped if its ID or embedding is null, the embedding's length differs from ``dimensions``, or a component
    is null or non-finite after scaling. Duplicate rows are counted separately, and extra columns are ignored. The
    number of clusters is capped at the number of vectors, so empty input gives two empty DataFrames.
    """
    if (
        min(clusters, dimensions) < 1
        or rounds < 0
        or clusters * dimensions > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"clusters times dimensions must be 1 to {MAX_CENTROID_COMPONENTS}, and rounds at least 0"
        )
    spark = embeddings_df.sparkSession
    with staging_tables(spark) as write_staging:
        vectors_df = write_staging(_prepare_vectors(embeddings_df, dimensions, scale))
        hashed_df = vectors_df.select(
            F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256).alias("lot"), "vector"
        )
        initial_vectors = (
            hashed_df.orderBy("lot", "vector")
            .limit(clusters)
            .toArrow()["vector"]
            .combine_chunks()
        )
        if not len(initial_vectors):
            return empty_table(spark, _ASSIGNMENTS_SCHEMA), empty_table(
                spark, _CLUSTERS_SCHEMA
            )
        centroids = _to_point_matrix(initial_vectors)
        for _ in range(rounds):
            previous_centroids, centroids = centroids, _update_centroids(
                vectors_df, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        assign = partial(_assign_clusters, shared=_broadcast_tree(spark, centroids))
        assignments_df = materialize(
            vectors_df.mapInArrow(assign, _ASSIGNMENTS_SCHEMA), "clusters"
        )

    centroid_strings = [
        [str(component) for component in centroid] for centroid in centroids.tolist()
    ]
    centroids_df = spark.createDataFrame(
        pa.table(
            {
                "cluster": np.arange(len(centroid_strings), dtype=np.int32),
                "centroid": centroid_strings,
            }
        )
    )
    inertia = F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))
    totals_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("vectors"), inertia.alias("inertia")
    )
    return assignments_df, centroids_df.join(totals_df, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "zeroifnull(vectors) as vectors",
        "if(vectors is null, 0, inertia) as inertia",
    )
