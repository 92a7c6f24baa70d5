"""Salted aggregation for adding group-level aggregates to every row when keys are skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def with_salted_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str]
) -> DataFrame:
    """Add per-``key`` aggregates given as ``name=(function, input)``, using ``F.min``, ``F.max`` or ``F.sum``.

    A window over ``key`` would send a whole group to one task. Instead, each group is salted with a hash of
    ``salt_by``, the partial aggregates are merged, and the result is joined back on key and salt.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "_salt"]).drop("_salt")
