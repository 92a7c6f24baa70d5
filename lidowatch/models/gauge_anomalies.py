"""Detect gauge anomalies by comparing readings with values predicted from rainfall and the site's other gauges.

Each series has up to four predictors (``witness`` in the output): the site's other series and its wetness,
an exponentially decayed sum of hourly rain. One linear regression per predictor is fitted on the first part
of the series, which is assumed to be normal behaviour. Each hour is scored using the predictor with the
median absolute standardised residual, so a single faulty gauge neither triggers nor masks an anomaly.
Fitting uses one row per series and hour, so its input size is bounded by the time range.

A site's readings are shuffled once and then carried as an array in each hourly row. Skewed sites that are too
large for one task are first aggregated by hour in parallel, and their readings are joined back after scoring.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import GAUGE_STATISTICS, SERIES_KEYS
from lidowatch.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)
from lidowatch.operators.hourly_rain import deduplicate_hours
from lidowatch.operators.rain import with_decayed_sum
from lidowatch.operators.readings import (
    latest_per_instant,
    when_series,
    filter_valid_readings,
)
from lidowatch.operators.shaping import choose_partition_count
from lidowatch.sinks.workspace import materialize

_WETNESS_COLUMN = "rain"
_WETNESS_HALF_LIFE_HOURS = 48
_MIN_BASELINE_HOURS = 24
_DRIFT_HOURS = 24
_READINGS_PER_TASK = 500_000

# Gauges have millimetre resolution, so use that as the lower bound on prediction error.
_RESOLUTION = 0.001

# 80% of normally distributed errors lie within this many standard deviations.
_Z_SCORE_80_PERCENT = 1.2816


def _lower_median(columns: Collection[str]) -> Column:
    """Return the lower median of the non-null values in ``columns``.

    Nulls are sorted last rather than removed because array filtering does not support code generation.
    """
    non_null_count = sum(F.isnotnull(name).cast("int") for name in columns)
    return F.get(
        F.sort_array(F.array(*columns), asc=False), F.shiftright(non_null_count, 1)
    )


def _rain_as_readings(hourly: DataFrame) -> DataFrame:
    """Convert rainfall to one reading per site and local hour, with a null ``prefix``."""
    return (
        deduplicate_hours(hourly)
        .filter(F.col("precipitation") > 0)
        .groupBy(
            "site_id",
            (F.floor(to_micros("ts_local") / MICROS_PER_HOUR) * MICROS_PER_HOUR).alias(
                "at"
            ),
        )
        .agg(F.sum("precipitation").alias("value"))
        .withColumns(
            {
                "prefix": F.lit(None).cast("string"),
                "reading_id": F.lit(0),
                "utc_offset_min": F.lit(0),
            }
        )
    )


def _with_local_hour(readings: DataFrame) -> DataFrame:
    """Add each reading's local ``hour`` index and drop its UTC offset."""
    local_time = (
        F.col("at") + F.col("utc_offset_min").cast("bigint") * MICROS_PER_MINUTE
    )
    return readings.withColumn("hour", F.floor(local_time / MICROS_PER_HOUR)).drop(
        "utc_offset_min"
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate by series and hour into ``readings``, their ``median`` and the value with the lowest reading ID."""
    hours = readings.groupBy(*SERIES_KEYS, "hour").agg(
        F.collect_list(F.struct("reading_id", "at", "value")).alias("readings")
    )
    sorted_values = F.sort_array("readings.value")
    count = F.size("readings")
    median = (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
    return hours.withColumns(
        {"median": median, "one_reading": F.array_min("readings")["value"]}
    )


def _build_site_hours(hours: DataFrame, series_config: DataFrame) -> DataFrame:
    """Set ``median`` to null for unconfigured series and populate ``rain`` for rows with a null prefix."""
    configured_prefixes = series_config.groupBy("site_id").agg(
        F.collect_set("prefix").alias("configured")
    )
    measures = {
        "rain": F.when(F.isnull("prefix"), F.col("one_reading")),
        "median": F.when(
            F.array_contains("configured", F.col("prefix")), F.col("median")
        ),
    }
    return (
        hours.join(configured_prefixes.hint("shuffle_hash"), "site_id", "left")
        .withColumns(measures)
        .drop("configured")
    )


def _with_signals(site_hours: DataFrame) -> DataFrame:
    """Return gauge rows with a five-row rolling median (``smooth``) and one predictor column per prefix.

    A series cannot predict itself, so its own column holds the wetness instead.
    """
    with_wetness = with_decayed_sum(
        site_hours,
        "wetness",
        "rain",
        F.col("hour"),
        0.5 ** (1 / _WETNESS_HALF_LIFE_HOURS),
    )
    series_window = Window.partitionBy(SERIES_KEYS).orderBy("hour")
    shifted_medians = {
        f"median_{index}": F.lead("median", index - 2).over(series_window)
        for index in range(5)
    }
    site_hour_window = Window.partitionBy("site_id", "hour")
    # Wetness is unknown before the first recorded rainfall.
    wetness = F.nullifzero("wetness")
    signals = {
        prefix: F.coalesce(
            when_series(prefix, wetness),
            F.max(when_series(prefix, "smooth")).over(site_hour_window),
        )
        for prefix in GAUGE_STATISTICS
    }
    gauges = with_wetness.filter(F.isnotnull("prefix")).withColumns(shifted_medians)
    return gauges.withColumn("smooth", _lower_median(shifted_medians)).withColumns(
        signals
    )


def _baseline(predictor: str, fraction: float) -> Column:
    """Return ``smooth`` for the first ``fraction`` of the series' hours that have a predictor value, then null."""
    series_window = Window.partitionBy(SERIES_KEYS)
    overlap_hours = F.count(predictor)
    is_baseline = overlap_hours.over(
        series_window.orderBy("hour")
    ) <= fraction * overlap_hours.over(series_window)
    return F.when(is_baseline, F.col("smooth"))


def _build_moment_columns(predictor: str) -> dict[str, Column]:
    """Map column names to the per-series count, means and sums of products of a predictor and its baseline."""
    moments = F.regr_count, F.regr_avgx, F.regr_avgy, F.regr_sxx, F.regr_sxy, F.regr_syy
    return {
        f"{predictor}_moment_{index}": moment(f"{predictor}_baseline", predictor).over(
            Window.partitionBy(SERIES_KEYS)
        )
        for index, moment in enumerate(moments)
    }


def _line(moment_columns: Collection[str]) -> Column:
    """Compute a least-squares fit from the ``_build_moment_columns`` columns.

    Returns null if the baseline is too short or the predictor is nearly constant.
    """
    hour_count, mean_signal, mean_value, sxx, sxy, syy = map(F.col, moment_columns)
    regression = F.struct(
        mean_signal.alias("mean_signal"),
        mean_value.alias("mean_value"),
        (sxy / sxx).alias("slope"),
        F.sqrt(sxx / hour_count).alias("signal_spread"),
        F.sqrt(
            F.greatest((syy - sxy * sxy / sxx) / hour_count, F.lit(_RESOLUTION**2))
        ).alias("error"),
    )
    return F.when(
        (hour_count >= _MIN_BASELINE_HOURS) & (sxx > _RESOLUTION**2), regression
    )


def _verdict(predictor: str) -> Column:
    """Return one predictor's estimate as a struct that sorts by absolute standardised residual.

    Returns null if the predictor has no value for the hour or no fitted regression.
    """
    regression = F.col(f"{predictor}_line")
    centred_signal = F.col(predictor) - regression["mean_signal"]
    expected = regression["mean_value"] + regression["slope"] * centred_signal
    # Widen the tolerance as the predictor moves away from its baseline mean, since extrapolation is less reliable.
    tolerance = regression["error"] * F.hypot(
        1.0, centred_signal / regression["signal_spread"]
    )
    prediction = F.struct(
        F.abs((F.col("smooth") - expected) / tolerance),
        F.when(F.col("prefix") == predictor, _WETNESS_COLUMN)
        .otherwise(predictor)
        .alias("witness"),
        expected.alias("expected"),
        tolerance.alias("tolerance"),
    )
    return F.when(centred_signal.isNotNull(), prediction)


def _compute_expected_values(signals: DataFrame, baseline_fraction: float) -> DataFrame:
    """Compute ``expected``, ``tolerance`` and ``drift_score`` per series and hour from the median-residual predictor."""
    smooth = F.col("smooth")
    moments = {prefix: _build_moment_columns(prefix) for prefix in GAUGE_STATISTICS}
    moment_columns = {
        name: moment
        for predictor_moments in moments.values()
        for name, moment in predictor_moments.items()
    }
    noise = (
        F.percentile("scatter", 0.8).over(Window.partitionBy(SERIES_KEYS))
        / _Z_SCORE_80_PERCENT
    )
    predictions = {f"{prefix}_verdict": _verdict(prefix) for prefix in GAUGE_STATISTICS}
    predicted_hours = (
        signals.withColumns(
            {
                f"{prefix}_baseline": _baseline(prefix, baseline_fraction)
                for prefix in GAUGE_STATISTICS
            }
        )
        .withColumn("scatter", F.abs(F.col("one_reading") - smooth))
        .withColumns({**moment_columns, "noise": noise})
        .withColumns(
            {f"{prefix}_line": _line(moments[prefix]) for prefix in GAUGE_STATISTICS}
        )
        .withColumns(predictions)
        .withColumn("verdict", _lower_median(predictions))
        .select(*SERIES_KEYS, "hour", "readings", smooth, "noise", "verdict.*")
    )
    standardised_residual = (smooth - F.col("expected")) / F.col("tolerance")
    drift_window = (
        Window.partitionBy(SERIES_KEYS)
        .orderBy("hour")
        .rangeBetween(1 - _DRIFT_HOURS, 0)
    )
    return predicted_hours.withColumn(
        "drift_score", F.sum(standardised_residual).over(drift_window) / _DRIFT_HOURS
    )


def _compute_anomaly_scores(
    predicted_readings: DataFrame, outlier_threshold: float, drift_threshold: float
) -> DataFrame:
    """Score and classify each reading against the expected value for its hour."""
    score = (F.col("value") - F.col("expected")) / F.hypot("tolerance", "noise")
    finding = (
        F.when(F.isnull("expected"), "unscored")
        .when(F.abs("drift_score") >= drift_threshold, "drift")
        .when(F.abs(score) >= outlier_threshold, "outlier")
        .otherwise("normal")
    )
    return predicted_readings.select(
        "reading_id",
        *SERIES_KEYS,
        from_micros("at").alias("instant"),
        "value",
        "expected",
        "witness",
        score.alias("score"),
        "drift_score",
        finding.alias("finding"),
    )


def _estimate_partitions_and_skew(readings: DataFrame) -> tuple[int, list[int]]:
    """Return the partition count and the IDs of skewed sites with more than ``_READINGS_PER_TASK`` readings.

    There are fewer skewed sites than partitions, so the list is safe to collect to the driver.
    """
    skewed_site_id = F.when(F.col("count") > _READINGS_PER_TASK, F.col("site_id"))
    row_count, skewed_sites = (
        readings.groupBy("site_id")
        .count()
        .agg(F.sum("count"), F.collect_list(skewed_site_id))
        .first()
    )
    return (
        choose_partition_count(
            readings.sparkSession, row_count or 0, _READINGS_PER_TASK
        ),
        skewed_sites,
    )


def score_readings(
    readings: DataFrame,
    hourly: DataFrame,
    series_config: DataFrame,
    baseline_fraction: float = 0.5,
    outlier_threshold: float = 6.0,
    drift_threshold: float = 3.0,
) -> DataFrame:
    """Score the latest version of each valid reading by its deviation from the ``expected`` value.

    ``score`` is the reading's residual and ``drift_score`` is the series' mean residual over the last
    24 hours, both in standard errors. ``finding`` is ``drift``, ``outlier``, ``normal``, or ``unscored`` if
    the series is not configured or no predictor could be fitted.
    """
    readings = readings.filter(
        F.isnotnull("site_id") & F.col("prefix").isin(*GAUGE_STATISTICS)
    )
    num_partitions, skewed_sites = _estimate_partitions_and_skew(readings)
    rain = _rain_as_readings(hourly)
    all_readings = filter_valid_readings(readings).select(rain.columns).union(rain)

    def repartition_by_site(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "site_id")

    def predict_hourly(hours: DataFrame) -> DataFrame:
        return _compute_expected_values(
            _with_signals(_build_site_hours(hours, repartition_by_site(series_config))),
            baseline_fraction,
        )

    def score_unskewed_sites(df: DataFrame) -> DataFrame:
        predictions = predict_hourly(
            _aggregate_hourly(
                _with_local_hour(latest_per_instant(repartition_by_site(df)))
            )
        )
        return _compute_anomaly_scores(
            predictions.select("*", F.inline_outer("readings")),
            outlier_threshold,
            drift_threshold,
        )

    def score_skewed_sites(df: DataFrame) -> DataFrame:
        latest = materialize(_with_local_hour(latest_per_instant(df)), "readings")
        predictions = predict_hourly(
            repartition_by_site(
                _aggregate_hourly(
                    latest.repartition(num_partitions, *SERIES_KEYS, "hour")
                )
            )
        )
        # Force a sort-merge join: both sides grow with the input, but compressed files can look small to the planner.
        return _compute_anomaly_scores(
            latest.join(predictions.hint("merge"), [*SERIES_KEYS, "hour"]),
            outlier_threshold,
            drift_threshold,
        )

    if not skewed_sites:
        return score_unskewed_sites(all_readings)
    is_skewed = F.col("site_id").isin(skewed_sites)
    return score_unskewed_sites(all_readings.filter(~is_skewed)).union(
        score_skewed_sites(all_readings.filter(is_skewed))
    )
