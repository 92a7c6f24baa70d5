"""Detect and summarise changes to each site's data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS

DAY_CHANGE_COLUMNS = ["added_days", "removed_days", "changed_days"]


def compute_site_versions(
    sites: DataFrame, *tables: DataFrame, salt: str = ""
) -> DataFrame:
    """Compute a ``version`` hash for each site in ``sites`` from ``salt`` and its rows in ``sites`` and ``tables``.

    Rows are hashed map-side and the hashes summed, so the result is order-independent and only partial
    aggregates are shuffled.
    """

    def hash_rows(table_index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include null indicators to capture their positions.
        hash_inputs = [F.lit(table_index), *df.columns, *map(F.isnull, df.columns)]
        return df.select(
            "site_id",
            F.lit(table_index == 0).alias("is_site"),
            F.xxhash64(*hash_inputs).alias("hash"),
        )

    hashes = reduce(
        DataFrame.union,
        [hash_rows(table_index, df) for table_index, df in enumerate([sites, *tables])],
    )
    hash_sums = [
        F.sum(F.shiftright("hash", 32)),
        F.sum(F.col("hash").bitwiseAND(2**32 - 1)),
    ]
    version = F.hex(F.xxhash64(F.lit(salt), *hash_sums)).alias("version")
    return (
        hashes.groupBy("site_id")
        .agg(version, F.bool_or("is_site").alias("listed"))
        .filter("listed")
        .drop("listed")
    )


def compute_day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the added, removed and changed days per site (``DAY_CHANGE_COLUMNS``) between two snapshots.

    Both must have the same columns and one row per site and day. A day has changed if any of its values
    differs under null-safe comparison.
    """
    values = F.struct(after.drop(*SITE_DAY_KEYS).columns)
    snapshots = [
        df.select(*SITE_DAY_KEYS, values.alias(name))
        for name, df in {"old": before, "new": after}.items()
    ]
    conditions = [F.isnull("old"), F.isnull("new"), F.col("old") != F.col("new")]
    counts = [
        F.count_if(condition).cast("int").alias(name)
        for name, condition in zip(DAY_CHANGE_COLUMNS, conditions)
    ]
    return (
        snapshots[0]
        .join(snapshots[1], SITE_DAY_KEYS, "full")
        .groupBy("site_id")
        .agg(*counts)
    )
