"""Skew-resistant window operations for series that are too large for one task.

A window partitioned only by series sorts the whole series in one task, and a single sensor may account for
a third of all rows. These helpers split each series into blocks that are processed in parallel. Only the
few rows at block boundaries go through a per-series window.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lidowatch.functions.clock import floor_to_multiple


def explode_to_overlapping_blocks(
    df: DataFrame, lookback: Column | int, width: int
) -> DataFrame:
    """Replicate each row into every ``block`` of size ``width`` that overlaps ``[at, at + lookback]``.

    A window over one block then covers the full ``lookback`` for each of the block's own rows,
    which are those with ``at >= block``.
    """
    at = F.col("at")
    blocks = F.sequence(
        floor_to_multiple(at, width),
        floor_to_multiple(at + lookback, width),
        F.lit(width).cast("bigint"),
    )
    return df.withColumn("block", F.explode(blocks))


def with_quantile_blocks(
    df: DataFrame, order_col: str, sample: DataFrame | None = None
) -> DataFrame:
    """Add ``block``, an ascending bucket index that splits numeric ``order_col`` into roughly equal-sized groups.

    Intended for IDs with an unknown distribution. Boundaries are computed in one pass over ``sample`` or ``df``
    and then fixed as constants, so a recomputed task assigns the same blocks.
    """
    num_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [index / num_blocks for index in range(1, num_blocks + 1)]
    quantiles = (df if sample is None else sample).approxQuantile(
        order_col, probabilities, 0.1 / num_blocks
    )
    splits = [float("-inf"), *(sorted(set(quantiles)) or [0.0]), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="block").transform(
        df
    )


def with_neighbourhood(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    radius: int,
    wanted: Column,
) -> DataFrame:
    """Add a ``neighbourhood`` array and return the rows matching ``wanted``, which may reference that array.

    The array holds ``value_col`` from ``radius`` rows before to ``radius`` rows after, padded with nulls at the
    ends of a series. ``df`` must have a ``block`` column that is non-decreasing in ``order_col``.
    Only matching rows and rows near a block boundary are shuffled a second time.
    """
    neighbourhood = F.col("neighbourhood")
    is_incomplete = F.col("_open")
    is_boundary = F.col("_needed")
    block_window = Window.partitionBy(*keys, "block").orderBy(order_col)
    # Interior rows pass through unchanged. Keep them partitioned by block to avoid skew when many rows match.
    series_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("block"))
    ).orderBy(order_col)

    def collect_neighbours(window: WindowSpec) -> Column:
        return F.array(
            *[
                F.lead(value_col, offset).over(window)
                for offset in range(-radius, radius + 1)
            ]
        )

    def is_near_boundary(distance: int) -> Column:
        return (
            F.lag(order_col, distance).over(block_window).isNull()
            | F.lead(order_col, distance).over(block_window).isNull()
        )

    flagged = df.withColumns(
        {
            "neighbourhood": collect_neighbours(block_window),
            "_open": is_near_boundary(radius),
            "_needed": is_near_boundary(2 * radius),
        }
    )
    candidates = flagged.withColumn(
        "neighbourhood", F.when(~is_incomplete & wanted, neighbourhood)
    ).filter(is_boundary | neighbourhood.isNotNull())
    completed = candidates.withColumn(
        "neighbourhood",
        F.when(is_incomplete, collect_neighbours(series_window)).otherwise(
            neighbourhood
        ),
    )
    return completed.filter(neighbourhood.isNotNull() & wanted).drop("_open", "_needed")


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the 1-based row ``number``, ``previous`` (lag of ``value_col``) and ``next`` (lead of ``order_col``) per series.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_col``; ``value_col`` must not be null.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(order_col)
    series_window = Window.partitionBy(*keys).orderBy("block")
    block_results = df.withColumns(
        {
            "number": F.row_number().over(block_window),
            "previous": F.lag(value_col).over(block_window),
            "next": F.lead(order_col).over(block_window),
            "_first": F.first(order_col).over(block_window),
        }
    )
    boundaries = block_results.filter(F.isnull("next")).select(
        *keys,
        "block",
        (F.sum("number").over(series_window) - F.col("number")).alias("_rows_before"),
        F.lag(value_col).over(series_window).alias("_previous"),
        F.lead("_first").over(series_window).alias("_next"),
    )
    return block_results.join(boundaries, [*keys, "block"]).select(
        *df.columns,
        (F.col("_rows_before") + F.col("number")).alias("number"),
        F.coalesce("previous", "_previous").alias("previous"),
        F.coalesce("next", "_next").alias("next"),
    )
