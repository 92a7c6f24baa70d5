"""Tests for the models on held-out data, injected anomalies and minimal training data."""

import math
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from lidowatch.models import gauge_anomalies, reports
from lidowatch.models.forecast_bias import corrected_temperatures
from lidowatch.models.gauge_anomalies import score_readings
from lidowatch.models.nowcasts import nowcast_blooms, nowcast_ecoli
from lidowatch.models.site_clusters import (
    FEATURES,
    cluster_profiles,
    build_quality_profiles,
)
from lidowatch.models.site_lines import fit_site_rating_curves
from lidowatch.sources.tables import read_tables
from tests.building import (
    timestamp_at,
    day,
    with_sequential_ids,
    make_reading,
    make_series,
)
from tests.comparing import assert_same_rows, data_dir, rows


def test_ecoli_predictions_beat_constant_baseline(spark):
    predictions = reports.predict_ecoli(spark, data_dir("sf0.01")).toPandas()
    labelled = predictions.dropna()
    assert predictions.predicted_log.map(math.isfinite).all() and len(labelled) >= 200
    rmse = math.sqrt(((labelled.predicted_log - labelled.actual_log) ** 2).mean())
    assert rmse <= 0.85 * labelled.actual_log.std(ddof=0)


def test_bloom_probabilities_meet_auc_threshold(spark):
    predictions = reports.predict_cyanobacteria(spark, data_dir("sf0.01")).toPandas()
    positive_probs, negative_probs = (
        predictions.probability[predictions.observed == label].to_numpy()
        for label in (1, 0)
    )
    assert predictions.probability.between(0, 1).all()
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.7


@pytest.mark.parametrize("nowcast", [nowcast_ecoli, nowcast_blooms])
def test_nowcasts_do_not_leak_future_data(spark, odd_dir, nowcast):
    samples_df, history_df = read_tables(
        spark, odd_dir, "water_samples", "site_history"
    )
    before_cutoff = F.col("day") < F.lit(day(1))
    through_end_day = F.col("day") <= F.lit(day(10))
    with_future_df = nowcast(samples_df, history_df, day(1)).where(through_end_day)
    without_future_df = nowcast(
        samples_df.where(before_cutoff), history_df.where(through_end_day), day(1)
    )
    assert_same_rows(
        with_future_df.select(with_future_df.columns[:3]),
        without_future_df.select(without_future_df.columns[:3]),
    )


@pytest.mark.parametrize("flags", [[], [1], [0, 0], [0, 1]])
def test_nowcasts_are_finite_with_minimal_training_data(table, flags):
    history = [
        {"site_id": 1, "day": day(n), "precip_mm": n, "temp_mean_c": n}
        for n in range(4)
    ]
    history += [
        {"site_id": 2, "day": day(5)},
        {"site_id": 3, "day": day(5), "temp_mean_c": 1e300, "precip_mm": -9},
    ]
    samples = [
        {"site_id": 1, "day": day(n), "cyano_observed": flag, "focus_ecoli": flag}
        for n, flag in enumerate(flags)
    ]
    for nowcast in (nowcast_ecoli, nowcast_blooms):
        estimates = rows(
            nowcast(
                table("water_samples", samples), table("site_history", history), day(3)
            )
        )
        assert [math.isfinite(row[2]) for row in estimates] == [True] * 3


def test_bias_correction_reduces_mean_absolute_temperature_error(spark):
    forecasts = reports.correct_forecast_temperature(
        spark, data_dir("sf0.01")
    ).toPandas()
    errors = (
        forecasts[["forecast_c", "corrected_c"]]
        .sub(forecasts.observed_c, axis=0)
        .dropna()
        .abs()
    )
    assert forecasts.corrected_c.notna().all() and len(errors) >= 500
    assert errors.corrected_c.mean() <= 0.85 * errors.forecast_c.mean()


def test_bias_is_fitted_only_on_data_available_at_cutoff(table):
    forecast_issues = [
        {
            "site_id": site_id,
            "issued_at": timestamp_at(day_number),
            "day": day(day_number),
            "temperature_2m_max": 12,
        }
        for site_id, day_number in [(1, 1), (1, 5), (1, 5), (2, 5)]
    ]
    observations = [
        {
            "site_id": 1,
            "day": day(day_number),
            "fetched_at": timestamp_at(fetch_day),
            "temperature_2m_max": value,
        }
        for day_number, fetch_day, value in [(1, 2, 10), (1, 5, 30), (5, 6, 40)]
    ]
    tables = table("forecast_issues", forecast_issues), table(
        "weather_daily", observations
    )
    columns = ["site_id", "corrected_c", "observed_c"]
    assert rows(corrected_temperatures(*tables, day(5)), *columns) == [
        (1, 10, 40),
        (2, 10, None),
    ]
    assert {
        row[1] for row in rows(corrected_temperatures(*tables, day(1)), *columns)
    } == {12}


def test_four_clusters_meet_explained_variance_threshold(spark):
    sites = reports.cluster_sites(spark, data_dir("sf0.01")).toPandas()
    z_scores = (sites[FEATURES] - sites[FEATURES].mean()) / sites[FEATURES].std(ddof=0)
    residuals = z_scores - z_scores.groupby(sites.cluster).transform("mean")
    assert set(sites.cluster) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (z_scores**2).to_numpy().sum()


@pytest.mark.parametrize("counts", [[], [7], [7, 7], [7, 900, 7, 900]])
def test_sites_with_identical_profiles_share_a_cluster(table, counts):
    samples = [
        {
            "site_id": site_id,
            "day": day(day_number),
            "focus_ecoli": count,
            "focus_temp_c": 15.1,
            "cyano_observed": 0,
        }
        for site_id, count in enumerate(counts)
        for day_number in range(5)
    ]
    clusters = rows(
        cluster_profiles(build_quality_profiles(table("water_samples", samples))),
        "log_ecoli",
        "cluster",
    )
    assert len(clusters) == len(counts)
    assert (
        len(set(clusters))
        == len({cluster for _, cluster in clusters})
        == len(set(counts))
    )


def test_rating_curve_fit_is_robust_to_spikes(table):
    readings = []
    for hour in range(24):
        level = 1 + hour / 10
        readings += [
            make_reading(timestamp_at(1, hour), level),
            make_reading(timestamp_at(1, hour + 0.9), 5000, "discharge"),
        ]
        readings += [
            make_reading(timestamp_at(1, hour + offset), 3 * level**1.5, "discharge")
            for offset in (0, 0.5)
        ]
    curve = fit_site_rating_curves(
        table("gauge_readings", with_sequential_ids(readings, "reading_id"))
    ).first()
    assert tuple(curve) == pytest.approx((1, 24, math.log(3), 1.5, 0), abs=1e-6)


def test_detects_injected_drift_and_spikes_without_flagging_flood(table):
    rng, wetness, readings, rain = Random(0), 0.0, [], []
    spike_hours, drift_start = (50, 300), 330
    for hour in range(480):
        precip_mm = {20: 6.0, 130: 9.0, 380: 40.0}.get(hour, 0.0)
        wetness = 0.985 * wetness + precip_mm
        rain.append(
            {
                "site_id": 1,
                "ts_local": timestamp_at(1, hour),
                "precipitation": precip_mm,
                "fetched_at": timestamp_at(30),
            }
        )
        faults = {
            "level": 0.002 * max(hour - drift_start, 0),
            "discharge": 3 * (hour in spike_hours),
        }
        for prefix, gain in {
            "discharge": 0.1,
            "level": 0.02,
            "upstream_level": 0.01,
            "downstream_level": 0.03,
        }.items():
            value = round(
                2 + gain * wetness + faults.get(prefix, 0) + rng.gauss(0, 0.005), 3
            )
            readings.append(
                make_reading(timestamp_at(1, hour), value, prefix, utc_offset_min=120)
            )
    readings += [
        make_reading(timestamp_at(1), 1, site_id=2),
        make_reading(timestamp_at(1), 1, site_id=3),
    ]
    config = [
        *[
            make_series(1, prefix)
            for prefix in {record["prefix"] for record in readings}
        ],
        make_series(2),
    ]

    scored = score_readings(
        table("gauge_readings", with_sequential_ids(readings, "reading_id")),
        table("weather_hourly", rain),
        table("series_config", config),
    ).toPandas()
    scored["hour"] = (scored.reading_id - 1) // 4
    drifting, outliers = (
        scored[scored.finding == finding] for finding in ("drift", "outlier")
    )
    assert (
        set(drifting.prefix) == {"level"}
        and drift_start < drifting.hour.min() < drift_start + 48
    )
    assert drifting.hour.max() == 479
    spikes = outliers[outliers.prefix != "level"]
    assert sorted(zip(spikes.prefix, spikes.hour)) == [
        ("discharge", hour) for hour in spike_hours
    ]
    assert list(scored.finding[scored.site_id > 1]) == ["unscored"] * 2


def test_readings_are_scored_in_one_shuffle_without_intermediate_tables(
    spark, odd_dir, capsys
):
    scored_df = reports.detect_gauge_anomalies(spark, odd_dir)
    scored_df.explain()
    plan_above_union = capsys.readouterr().out.split("Union")[0]
    assert len(re.findall(r"Exchange hashpartitioning", plan_above_union)) == 1
    assert all(odd_dir in path for path in scored_df.inputFiles())


def test_scores_are_unchanged_when_skewed_site_exceeds_task_limit(table, monkeypatch):
    rng = Random(0)
    prefixes = ["level", "discharge", "upstream_level"]
    hourly_rate_by_site = {1: 4, 2: 1}
    readings = [
        make_reading(
            timestamp_at(1, step / rate),
            round(rng.random(), 3),
            prefix,
            site_id,
            utc_offset_min=rng.choice([60, 120]),
        )
        for site_id, rate in hourly_rate_by_site.items()
        for prefix in prefixes
        for step in range(150 * rate)
    ]
    rain = [
        {
            "site_id": n,
            "ts_local": timestamp_at(1, 3),
            "precipitation": 5.0,
            "fetched_at": timestamp_at(30),
        }
        for n in hourly_rate_by_site
    ]
    tables = (
        table("gauge_readings", with_sequential_ids(readings, "reading_id")),
        table("weather_hourly", rain),
        table(
            "series_config",
            [
                make_series(site_id, prefix)
                for site_id in hourly_rate_by_site
                for prefix in prefixes[:2]
            ],
        ),
    )
    baseline_scores = score_readings(*tables).toArrow()
    monkeypatch.setattr(gauge_anomalies, "_READINGS_PER_TASK", 1000)
    assert_same_rows(score_readings(*tables), baseline_scores)
    assert {"normal", "unscored"} <= set(baseline_scores["finding"].to_pylist())
