"""Tests for gauge operators at time bucket boundaries and thresholds, and for error bounds of approximate aggregates."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random
from statistics import median

import pyarrow.parquet as pq
import pytest

from lidowatch.operators import gauge_curves, gauge_days, gauge_faults
from lidowatch.plans.gauges.reports import (
    approx_delivery_delay,
    approx_gauge_coverage,
    approx_gauge_quantiles,
)
from lidowatch.session import temporary_settings
from lidowatch.sources import tables
from lidowatch.sql_files import load_sql
from tests.building import (
    make_arrow_table,
    timestamp_at,
    day,
    with_sequential_ids,
    make_reading,
)
from tests.comparing import rows, run_sql

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def feed(table):
    return lambda readings: table(
        "gauge_readings", with_sequential_ids(readings, "reading_id")
    )


def test_daily_statistics_count_repeated_dst_hour_twice_and_deduplicate_corrections(
    feed,
):
    readings = [
        make_reading(timestamp_at(25, 2), 1, utc_offset_min=120),
        make_reading(timestamp_at(25, 2), 9, utc_offset_min=60),
        make_reading(timestamp_at(25, 2), 1.001, utc_offset_min=60),
        make_reading(timestamp_at(25, 2), "--", utc_offset_min=60),
        make_reading(timestamp_at(26, 0.5), "NaN", utc_offset_min=60),
    ]
    assert rows(
        gauge_days.corrected_daily_statistics(feed(readings)),
        "day",
        "level_mean",
        "level_max",
    ) == [
        (day(25), 1.0, 1.001),
        (day(26), None, None),
    ]


def test_outage_requires_gap_longer_than_three_hours(feed):
    times = [timestamp_at(1), timestamp_at(1, 3), timestamp_at(1, 6) + ONE_MICROSECOND]
    readings = [
        *[make_reading(time, 1) for time in times],
        make_reading(timestamp_at(1, 5), "--"),
        make_reading(timestamp_at(1), 1, "discharge"),
    ]
    assert rows(
        gauge_faults.detect_outages(feed(readings)), "prefix", "last_seen", "resumed_at"
    ) == [
        ("discharge", timestamp_at(1), None),
        ("level", timestamp_at(1, 3), times[-1]),
    ]


def test_single_value_change_within_bucket_ends_flatline(feed):
    constant_readings = [
        make_reading(timestamp_at(1, hour), ["1.25", "1250e-3"][hour % 2])
        for hour in range(20)
    ]
    flatlines_df = gauge_faults.detect_flatlines(
        feed(
            [
                *constant_readings,
                make_reading(timestamp_at(1, 7.5), 1.3),
                make_reading(timestamp_at(1, 12.5), "--"),
            ]
        )
    )
    assert rows(flatlines_df, "started_at", "ended_at", "readings") == [
        (timestamp_at(1), timestamp_at(1, 7), 8),
        (timestamp_at(1, 8), timestamp_at(1, 19), 12),
    ]


def test_flatline_detection_spans_midnight_and_scales_partitions_with_input(
    feed, quick_plans, monkeypatch, capsys
):
    monkeypatch.setattr(gauge_faults, "_READINGS_PER_TASK", 20)
    # Runs of the same value, separated by one different reading: within a day, at its end and at its start.
    flatline_ranges = [(2, 9), (11, 22), (24, 47), (49, 100), (110, 116)]
    values = [
        -1 if any(first <= hour <= last for first, last in flatline_ranges) else hour
        for hour in range(120)
    ]
    flatlines_df = gauge_faults.detect_flatlines(
        feed(
            [
                make_reading(timestamp_at(1, hour), value)
                for hour, value in enumerate(values)
            ]
        )
    )
    expected = [
        (timestamp_at(1, first), timestamp_at(1, last), last - first + 1)
        for first, last in flatline_ranges
    ]
    assert rows(flatlines_df, "started_at", "ended_at", "readings") == expected
    flatlines_df.explain()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out) == [
        "8",
        "8",
    ]


def test_large_table_is_read_in_small_splits_without_changing_session(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "gauge_readings.parquet"
    readings = with_sequential_ids(
        [make_reading(timestamp_at(1, hour), hour) for hour in range(800)], "reading_id"
    )
    pq.write_table(
        make_arrow_table("gauge_readings", readings), path, row_group_size=50
    )
    with temporary_settings(
        spark,
        {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.minPartitionNum": 1},
    ):
        unsplit_df = tables.read_table(spark, str(tmp_path), "gauge_readings")
        original_conf = spark.conf.getAll
        monkeypatch.setitem(
            tables._SPLIT_BYTES, "gauge_readings", path.stat().st_size // 8
        )
        split_df = tables.read_table(spark, str(tmp_path), "gauge_readings")
        assert (
            unsplit_df.rdd.getNumPartitions() == 1
            and split_df.rdd.getNumPartitions() >= 8
        )
        assert split_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert split_df.schema == unsplit_df.schema and rows(split_df) == rows(
            unsplit_df
        )


@pytest.mark.parametrize("minutes_apart", [1, 25, 500])
def test_spike_detection_does_not_depend_on_bucket_boundaries(feed, minutes_apart):
    values = [
        9 if index % 7 == 2 else 1.1 if index % 7 == 5 else 1 for index in range(1402)
    ]
    readings = [
        make_reading(timestamp_at(1, index * minutes_apart / 60), value)
        for index, value in enumerate(values)
    ]
    expected = [
        (index + 1,)
        for index, value in enumerate(values)
        if value == 9 and 3 <= index < len(values) - 3
    ]
    assert rows(gauge_faults.detect_spikes(feed(readings)), "reading_id") == expected


@pytest.mark.parametrize("reach", [1, 3])
def test_spike_detection_matches_brute_force_on_irregular_duplicate_and_invalid_readings(
    feed, reach
):
    random = Random(reach)
    raw_values = [1, 1, 1, 2, 9, "--", None]
    readings = []
    for site_id, prefix in [(1, "level"), (None, "level"), (1, None)]:
        hours = accumulate(random.choice([0, 1, 1, 1, 2, 9, 60]) for _ in range(600))
        readings += [
            make_reading(
                timestamp_at(1, hour), random.choice(raw_values), prefix, site_id
            )
            for hour in hours
        ]
    readings = with_sequential_ids(
        [
            *readings,
            make_reading(None, 9),
            make_reading(timestamp_at(2), 9, utc_offset_min=None),
        ],
        "reading_id",
    )

    series, expected = defaultdict(dict), []
    for reading in readings:
        if (
            reading["ts_local"]
            and reading["utc_offset_min"] == 0
            and reading["value_text"] not in ("--", None)
        ):
            series[reading["site_id"], reading["prefix"]][reading["ts_local"]] = (
                reading["reading_id"],
                int(reading["value_text"]),
            )
    for latest_by_timestamp in series.values():
        ids, values = zip(*latest_by_timestamp.values())
        for index in range(reach, len(values) - reach):
            window = values[index - reach : index + reach + 1]
            median_abs_deviation = median(
                abs(value - median(window)) for value in window
            )
            if abs(values[index] - median(window)) > 5 * median_abs_deviation:
                expected.append((ids[index], median(window), median_abs_deviation))
    spikes_df = gauge_faults.detect_spikes(
        feed(readings + readings[::3]), reach, spreads=5
    )
    assert len(expected) > 50 and rows(
        spikes_df, "reading_id", "local_median", "spread"
    ) == sorted(expected)


def test_time_weighted_means_cap_duration_and_split_at_midnight(feed):
    means_df = gauge_curves.time_weighted_means(
        feed(
            [
                make_reading(timestamp_at(1, 22), 1),
                make_reading(timestamp_at(1, 23), 4),
                make_reading(timestamp_at(3), 7),
            ]
        )
    )
    assert rows(means_df, "utc_day", "covered_seconds", "weighted_mean") == [
        (day(1), 7200, 2.5),
        (day(2), 7200, 4),
    ]


def test_resample_hourly_interpolates_gaps_up_to_six_hours(feed):
    readings = [
        make_reading(timestamp_at(1, 0.5), 99),
        make_reading(timestamp_at(1, 0.5), 0),
        make_reading(timestamp_at(1, 6.5), 12),
        make_reading(timestamp_at(1, 13), 5),
    ]
    resampled = rows(
        gauge_curves.resample_hourly(feed(readings)), "hour_utc", "value", "method"
    )
    assert [hour for hour, _, _ in resampled] == [
        timestamp_at(1, hour) for hour in range(1, 14)
    ]
    assert [value for _, value, _ in resampled] == pytest.approx(
        [1, 3, 5, 7, 9, 11, *[None] * 6, 5]
    )
    assert [method for _, _, method in resampled] == ["interpolated"] * 6 + [
        "gap"
    ] * 6 + ["observed"]


def test_lock_level_asof_join_has_inclusive_one_hour_lookback(feed):
    times = [
        timestamp_at(1, 5.5) - ONE_MICROSECOND,
        timestamp_at(1, 5.5),
        timestamp_at(1, 6.5),
        timestamp_at(1, 6.5) + ONE_MICROSECOND,
    ]
    readings = [
        make_reading(timestamp_at(1, 5.5), 2, "downstream_level"),
        *[make_reading(time, 5, "upstream_level") for time in times],
    ]
    assert rows(
        gauge_curves.lock_level_differences(feed(readings)), "instant", "drop_m"
    ) == list(zip(times, [None, 3, 3, None]))


def compute_exact_aggregates(
    data_dir: str, group_keys: str, aggregates: str, condition: str
) -> dict[tuple, tuple]:
    sql = f"SELECT {group_keys}, {aggregates} FROM ({load_sql('typed_readings')}) WHERE {condition} GROUP BY {group_keys}"
    records = [tuple(record.values()) for record in run_sql(sql, data_dir).to_pylist()]
    return {record[:2]: record[2:] for record in records}


def test_value_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    exact = compute_exact_aggregates(
        any_dir, "site_id, prefix", "list(value ORDER BY value)", "value IS NOT NULL"
    )
    for site_id, prefix, count, *estimates in approx_gauge_quantiles(
        spark, any_dir
    ).collect():
        (values,) = exact.pop((site_id, prefix))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * count) <= 0.01 * count + 1
            ]
    assert not exact


def test_delay_quantiles_are_within_half_percent_rank_error(spark, any_dir):
    delays_sql = "list_sort(list((epoch_us(received_at) - epoch_us(instant)) / 1e6))"
    exact = compute_exact_aggregates(
        any_dir, "prefix, day", delays_sql, "instant IS NOT NULL"
    )
    for prefix, local_day, count, *estimates, max_delay in approx_delivery_delay(
        spark, any_dir
    ).collect():
        (values,) = exact.pop((prefix, local_day))
        assert (count, max_delay) == (len(values), values[-1]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = math.floor((quantile - 0.005) * count - 1)
            max_rank = math.ceil((quantile + 0.005) * count + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )
    assert not exact


def test_coverage_is_within_five_percent(spark, any_dir):
    aggregates = "count(*), count(DISTINCT (site_id, instant)), list(DISTINCT site_id)"
    exact = compute_exact_aggregates(
        any_dir, "prefix, day", aggregates, "instant IS NOT NULL AND value IS NOT NULL"
    )
    actual = rows(approx_gauge_coverage(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(exact)
    for prefix, local_day, count, *estimates in actual:
        reading_count, measurement_count, site_ids = exact[prefix, local_day]
        trailing_week_sites = [
            exact.get((prefix, local_day - timedelta(days=days_back)), (0, 0, []))[2]
            for days_back in range(7)
        ]
        assert count == reading_count
        assert estimates == pytest.approx(
            [measurement_count, len(site_ids), len(set().union(*trailing_week_sites))],
            rel=0.05,
            abs=2,
        )
