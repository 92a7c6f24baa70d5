"""Rainfall totals over a table with one row per site and day.

Per-site window partitions stay small: 100 years of daily data is only 36,525 rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.functions.clock import floor_to_multiple
from lidowatch.functions.numbers import combine_partial_sums, split_by_magnitude
from lidowatch.operators.merge import top_n_per_key

# Window size, in daily rows, of each trailing total column.
TRAILING_ROWS = {"precip_24h_mm": 1, "precip_48h_mm": 2, "precip_72h_mm": 3}

# A day with at least this much rain counts as wet.
WET_DAY_THRESHOLD_MM = 1

# Upper bound on the scale factor, chosen to stay well clear of double overflow.
_MAX_SCALE_FACTOR = 1e150


def with_trailing_totals(daily_df: DataFrame) -> DataFrame:
    """Add rolling sums of ``precip_mm`` over each site's last one, two and three rows, rounded to one decimal.

    The windows are row-based, so they span more calendar days when dates are missing. Nulls are ignored.
    """
    site_window = Window.partitionBy("site_id").orderBy("day")
    parts = dict(zip(["_ordinary", "_huge"], split_by_magnitude("precip_mm")))
    totals = {
        name: combine_partial_sums(
            *[
                F.sum(part).over(site_window.rowsBetween(1 - num_rows, 0))
                for part in parts
            ],
            places=1
        )
        for name, num_rows in TRAILING_ROWS.items()
    }
    return daily_df.withColumns(parts).withColumns(totals).drop(*parts)


def wettest_sites_per_day(
    daily_df: DataFrame, sites: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` sites per day by 72-hour rainfall, breaking ties by lowest site ID."""
    wet_days = with_trailing_totals(daily_df).filter(F.col("precip_72h_mm") > 0)
    top_sites = top_n_per_key(
        wet_days, ["day"], [F.desc("precip_72h_mm"), "site_id"], n, "place"
    )
    with_names = top_sites.join(sites.select("site_id", "name"), "site_id", "left")
    return with_names.select("day", "place", "site_id", "name", "precip_72h_mm")


def with_decayed_sum(
    df: DataFrame, output_col: str, value_col: str, step: Column, decay: float
) -> DataFrame:
    """Add a per-site running sum of ``value_col`` that decays by a factor of ``decay`` per unit of ``step``.

    The recurrence is computed as a cumulative sum of values scaled to a common step. The scale factor would
    overflow over years of data, so it resets for each block of steps, and the sums of earlier blocks are
    decayed and added back. Input that is already partitioned by site is not shuffled again.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must be between 0 and 1")
    block_size = math.ceil(-math.log(_MAX_SCALE_FACTOR, decay))
    current_step = F.col("_step")
    block = F.col("_block")
    # Ordering by block first does not change the row order, but lets all three windows share one sort.
    site_window = Window.partitionBy("site_id").orderBy(block, current_step)
    block_window = Window.partitionBy("site_id", block).orderBy(current_step)
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)

    def apply_decay(total: Column, from_step: Column) -> Column:
        return total * F.pow(decay, current_step - from_step)

    scaled_value = F.zeroifnull(value_col) * F.pow(decay, block - current_step)
    block_sums = (
        df.withColumn("_step", step)
        .withColumn("_block", floor_to_multiple(current_step, block_size))
        .withColumn("_own", apply_decay(F.sum(scaled_value).over(block_window), block))
        .withColumn(
            "_end",
            F.when(F.lead(block).over(site_window) != block, F.struct("_step", "_own")),
        )
        .withColumn("_ends", F.collect_list("_end").over(preceding_window))
    )
    total = F.aggregate(
        "_ends",
        "_own",
        lambda acc, block_end: acc + apply_decay(block_end["_own"], block_end["_step"]),
    )
    return block_sums.select(*df.columns, total.alias(output_col))


def antecedent_precipitation_index(
    daily_df: DataFrame, daily_decay: float = 0.85
) -> DataFrame:
    """Compute ``rain_index`` per site and day: all rainfall to date, decayed by ``daily_decay`` per calendar day."""
    with_index = with_decayed_sum(
        daily_df.repartition("site_id"),
        "rain_index",
        "precip_mm",
        F.unix_date("day"),
        daily_decay,
    )
    return with_index.select("site_id", "day", "rain_index")
