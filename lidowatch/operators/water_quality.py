"""Water quality statistics and comparisons of samples with weather and with each other.

Samples and history have one row per site and day, so per-site groups stay small enough for exact medians
and per-site windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import REFERENCE_POINTS, INDICATOR_BACTERIA, SITE_DAY_KEYS
from lidowatch.functions.numbers import decimal_difference, to_integer_or_null
from lidowatch.functions.statistics import safe_corr, decimal_median
from lidowatch.operators.merge import overlay_columns, top_n_per_key
from lidowatch.operators.rain import WET_DAY_THRESHOLD_MM, with_trailing_totals
from lidowatch.operators.shaping import rows_of

FOCUS_COUNT_COLUMNS = [f"focus_{indicator}" for indicator in INDICATOR_BACTERIA]


def log1p_count(count: Column | str) -> Column:
    """Return ``log1p`` of a bacteria count, or null for negative counts, which are data entry errors."""
    column = F.col(count) if isinstance(count, str) else count
    return F.when(column >= 0, F.log1p(column))


def plausible_temperature() -> Column:
    """Return the swimming spot's temperature, or null if it is outside the plausible range for open water."""
    temperature = F.col("focus_temp_c")
    return F.when(temperature.between(-5, 40), temperature)


def bloom_flag() -> Column:
    """Return 1 if a bloom was observed, 0 if not, and null for any other value."""
    flag = F.col("cyano_observed")
    return F.when(flag.isin(0, 1), flag)


def latest_samples_per_site(samples: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` samples per site, ranked by day with ``pos`` 1 as the newest."""
    return top_n_per_key(samples, ["site_id"], [F.desc("day")], n, "pos")


def with_conditions(
    samples: DataFrame, history: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """As-of join each sample to the latest history row at most ``max_age_days`` old, and add the days since rain."""
    condition_cols = [
        "conditions_day",
        "temp_mean_c",
        "discharge_mean",
        "precip_72h_mm",
    ]
    history_rows = with_trailing_totals(history).select(
        *SITE_DAY_KEYS,
        F.struct(F.col("day").alias("conditions_day"), *condition_cols[1:]).alias(
            "stored"
        ),
        F.when(F.col("precip_mm") >= WET_DAY_THRESHOLD_MM, F.col("day")).alias(
            "wet_day"
        ),
    )
    sample_rows = samples.select(
        *SITE_DAY_KEYS, *FOCUS_COUNT_COLUMNS, F.lit(True).alias("is_sample")
    )
    site_window = Window.partitionBy("site_id").orderBy("day")
    forward_filled = sample_rows.unionByName(
        history_rows, allowMissingColumns=True
    ).withColumns(
        {
            "stored": F.last("stored", ignorenulls=True).over(site_window),
            "wet_day": F.max("wet_day").over(site_window),
        }
    )
    recent_conditions = F.when(
        F.datediff("day", "stored.conditions_day") <= max_age_days, F.col("stored")
    )
    return forward_filled.filter("is_sample").select(
        *SITE_DAY_KEYS,
        *FOCUS_COUNT_COLUMNS,
        *[recent_conditions[name].alias(name) for name in condition_cols],
        F.datediff("day", "wet_day").alias("days_since_rain"),
    )


def ecoli_by_rain_class(samples: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize E. coli counts per site and 72-hour rainfall class (dry, light, moderate or heavy)."""
    ecoli = F.col("focus_ecoli")
    rain = F.col("precip_72h_mm")
    rain_class = (
        F.when(rain <= 0, "dry")
        .when(rain < 5, "light")
        .when(rain < 20, "moderate")
        .otherwise("heavy")
    )
    return (
        with_trailing_totals(
            overlay_columns(history, samples.select(*SITE_DAY_KEYS, ecoli))
        )
        .filter((ecoli >= 0) & rain.isNotNull())
        .groupBy("site_id", rain_class.alias("rain_class"))
        .agg(
            F.count("*").alias("samples"),
            F.median(ecoli).alias("median_ecoli"),
            F.max(ecoli).alias("max_ecoli"),
            F.exp(F.avg(F.ln(F.greatest(ecoli, F.lit(1))))).alias("geometric_mean"),
        )
    )


def rain_correlations(
    samples: DataFrame, history: DataFrame, max_lag: int = 5, min_pairs: int = 8
) -> DataFrame:
    """Correlate log bacteria counts with lagged rainfall, per site, indicator and lag."""
    lagged = samples.select(
        *SITE_DAY_KEYS,
        *FOCUS_COUNT_COLUMNS,
        F.explode(F.lit(list(range(max_lag + 1)))).alias("lag_days"),
    )
    rain = history.select(*SITE_DAY_KEYS, "precip_mm").filter(F.isnotnull("precip_mm"))
    log_counts = rows_of(
        {"germ": indicator, "log_count": log1p_count(f"focus_{indicator}")}
        for indicator in INDICATOR_BACTERIA
    )
    # Force a sort-merge join: both sides grow with sites and years, even if column pruning makes them look small to the planner.
    return (
        lagged.withColumn("day", F.date_sub("day", "lag_days"))
        .join(rain.hint("merge"), SITE_DAY_KEYS)
        .select("site_id", "lag_days", "precip_mm", log_counts)
        .filter(F.isnotnull("log_count"))
        .groupBy("site_id", "germ", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            safe_corr("precip_mm", "log_count").alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def reference_point_differences(samples: DataFrame) -> DataFrame:
    """Summarize same-day differences between the swimming spot and each reference point, per site and measure."""
    differences = rows_of(
        {
            "point": point,
            "measure": name,
            "difference": decimal_difference(f"focus_{name}", f"{point}_{name}"),
        }
        for point in REFERENCE_POINTS
        for name in ["temp_c", *INDICATOR_BACTERIA]
    )
    difference = F.col("difference")
    return (
        samples.select("site_id", differences)
        .filter(difference.isNotNull())
        .groupBy("site_id", "point", "measure")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(difference > 0).alias("focus_higher"),
            F.count_if(difference < 0).alias("focus_lower"),
            decimal_median(difference).alias("median_difference"),
        )
    )


def yearly_percentiles(samples: DataFrame) -> DataFrame:
    """Compute the exact percentiles used to classify bathing water, per site, year, sampling point and indicator."""
    counts = rows_of(
        {"point": point, "germ": indicator, "colonies": F.col(f"{point}_{indicator}")}
        for point in ["focus", *REFERENCE_POINTS]
        for indicator in INDICATOR_BACTERIA
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    percentiles = F.percentile("colonies", list(quantiles.values()))
    return (
        samples.select("site_id", F.year("day").alias("sample_year"), counts)
        .filter(F.col("colonies") >= 0)
        .groupBy("site_id", "sample_year", "point", "germ")
        .agg(
            F.count("*").alias("samples"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("colonies").alias("max_count"),
        )
    )


def bloom_episodes(samples: DataFrame) -> DataFrame:
    """Return one row per run of consecutive bloom sightings, with the date of the clear sample that ended it."""
    is_bloom = F.col("cyano_observed") == 1
    preceding_window = (
        Window.partitionBy("site_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: counting only preceding clear samples assigns each clear sample to the episode it ends.
    with_episode_id = samples.filter(bloom_flag().isNotNull()).withColumn(
        "episode", F.count_if(~is_bloom).over(preceding_window)
    )
    episodes = with_episode_id.groupBy("site_id", "episode").agg(
        F.min("day").alias("first_seen"),
        F.max(F.when(is_bloom, F.col("day"))).alias("last_seen"),
        F.count_if(is_bloom).cast("int").alias("sightings"),
        F.max(F.when(is_bloom, F.col("microcystins_ug_l"))).alias(
            "max_microcystins_ug_l"
        ),
        F.max(F.when(~is_bloom, F.col("day"))).alias("cleared_on"),
    )
    return episodes.filter(F.col("sightings") > 0).drop("episode")


def diff_published_counts(
    published: DataFrame,
    samples: DataFrame,
    fields: Sequence[str] = FOCUS_COUNT_COLUMNS,
) -> DataFrame:
    """Return the published counts that differ from the samples table, with the ``change`` a republish would make."""
    published_counts = published.select(
        *SITE_DAY_KEYS, F.struct(*fields).alias("shown")
    )
    field_pairs = rows_of(
        {
            "field": name,
            "published": to_integer_or_null(F.col(f"shown.{name}"), "bigint"),
            "sampled": F.col(name),
        }
        for name in fields
    )
    change_type = (
        F.when(F.isnull("published"), "added")
        .when(F.isnull("sampled"), "cleared")
        .otherwise("changed")
    )
    return (
        published_counts.join(samples, SITE_DAY_KEYS, "left")
        .select(*SITE_DAY_KEYS, field_pairs)
        .filter(~F.equal_null("published", "sampled"))
        .withColumn("change", change_type)
    )
