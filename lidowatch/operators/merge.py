"""Three strategies for merging incoming data into stored data. None of them coalesces values across rows.

* ``insert_if_absent``: keeps the stored row. Published days are never revised.
* ``upsert``: keeps the latest row. A null in a corrected sample overwrites the old value.
* ``overlay_columns``: replaces whole columns. A deleted sample is removed from its day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column ``rank_col``.

    Spark also applies this limit before the shuffle, so a hot key sends only ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], *order_by: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def union_with_stored_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both tables, flagging each row's source with ``is_stored``. Missing columns are filled with null."""
    return stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )


def insert_if_absent(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Keep the stored row per key, nulls included, or else insert the first incoming row by ``order_by``."""
    return first_per_key(
        union_with_stored_flag(stored, incoming), keys, F.desc("is_stored"), *order_by
    ).drop("is_stored")


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key. A stored row without a version counts as oldest."""
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    return first_per_key(combined, keys, F.desc_nulls_last(version_col))


def anti_join(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``excluded``."""
    return df.join(excluded.select(*keys).distinct(), list(keys), "left_anti")


def drop_overlapping_columns(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Drop the columns of ``base`` that are also in ``overlay``, except the site and day keys."""
    return base.drop(*[name for name in overlay.columns if name not in SITE_DAY_KEYS])


def overlay_columns(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Add or replace columns of ``base`` with those of ``overlay``, which has one row per site and day.

    This is a left join on site and day, implemented as a window per site. Trailing totals and documents also
    partition by site, so the wide daily table is shuffled once instead of up to three times with a join.
    """
    packed = overlay.select(
        *SITE_DAY_KEYS, F.struct(overlay.drop(*SITE_DAY_KEYS).columns).alias("_layer")
    )
    same_day_window = (
        Window.partitionBy("site_id")
        .orderBy("day")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        drop_overlapping_columns(base, overlay)
        .unionByName(packed, allowMissingColumns=True)
        .withColumn("_match", F.first("_layer", ignorenulls=True).over(same_day_window))
        .filter(F.isnull("_layer"))
        .select("*", "_match.*")
        .drop("_layer", "_match")
    )
