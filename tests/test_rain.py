"""Tests for rainfall aggregation and imputation from neighbouring sites."""

import math
from random import Random

import pytest

from lidowatch.operators import hourly_rain
from lidowatch.operators.neighbours import estimate_missing_rain
from lidowatch.operators.rain import (
    antecedent_precipitation_index,
    with_trailing_totals,
)
from lidowatch.sources.tables import read_tables
from lidowatch.sql_files import load_sql
from tests.building import timestamp_at, day, make_site, write_tables
from tests.comparing import assert_same_rows, rows, run_sql


def make_stored_rain_records(
    precip_by_day: dict[int, float | None], site_id: int = 1
) -> list[dict]:
    return [
        {"site_id": site_id, "day": day(day_number), "precip_mm": precip_mm}
        for day_number, precip_mm in precip_by_day.items()
    ]


def make_hourly_rain_records(precip_by_hour: dict[float, float | None]) -> list[dict]:
    return [
        {
            "site_id": 1,
            "ts_local": timestamp_at(1, h),
            "precipitation": mm,
            "fetched_at": timestamp_at(9),
        }
        for h, mm in precip_by_hour.items()
    ]


def test_trailing_totals_use_row_based_windows_and_skip_nulls(table):
    history_df = table(
        "site_history",
        make_stored_rain_records({7: 4.0, 2: 1.0, 4: None, 1: None, 3: 2.5})
        + make_stored_rain_records({5: 9.0}, 2),
    )
    totals_df = with_trailing_totals(history_df).filter("site_id = 1")
    assert rows(
        totals_df, "day", "precip_24h_mm", "precip_48h_mm", "precip_72h_mm"
    ) == [
        (day(1), None, None, None),
        (day(2), 1.0, 1.0, 1.0),
        (day(3), 2.5, 3.5, 3.5),
        (day(4), None, 2.5, 3.5),
        (day(7), 4.0, 4.0, 6.5),
    ]


def test_antecedent_precipitation_index_matches_recurrence_over_decades(table):
    rng = Random(0)
    precip_by_day = {
        n: rng.choice([None, 0.0, 3.2, 40.0])
        for n in range(-15_000, 0)
        if not -9000 < n < -3000
    }
    precip_by_day |= dict.fromkeys(range(1500), 0.0)
    expected = []
    precip_index = 0.0
    previous_day = min(precip_by_day)
    for day_number, precip_mm in precip_by_day.items():
        precip_index = (precip_mm or 0) + precip_index * 0.85 ** (
            day_number - previous_day
        )
        previous_day = day_number
        expected.append(precip_index)
    actual = rows(
        antecedent_precipitation_index(
            table("site_history", make_stored_rain_records(precip_by_day))
        )
    )
    assert [value for _, _, value in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_rolling_totals_exclude_window_lower_bound(table):
    totals_df = hourly_rain.rolling_totals(
        table(
            "weather_hourly",
            make_hourly_rain_records({0: 1.0, 24: None, 71: 0.25, 72: 0.2}),
        )
    )
    assert rows(totals_df, "ts_local", "rain_24h_mm", "rain_72h_mm", "hours_72h") == [
        (timestamp_at(1), 1.0, 1.0, 1),
        (timestamp_at(2), None, 1.0, 1),
        (timestamp_at(3, 23), 0.2, 1.2, 2),
        (timestamp_at(4), 0.4, 0.4, 2),
    ]


def test_rain_events_split_on_gaps_longer_than_six_hours(table):
    events_df = hourly_rain.sessionize_rain_events(
        table(
            "weather_hourly",
            make_hourly_rain_records({20: 0.1, 26: 0.2, 30: 0.0, 33: 5.0}),
        )
    )
    assert rows(events_df) == [
        (1, timestamp_at(1, 20), timestamp_at(2, 2), 2, 0.3, 0.2, None),
        (1, timestamp_at(2, 9), timestamp_at(2, 9), 1, 5.0, 5.0, 7.0),
    ]


@pytest.mark.parametrize("crowd", [2, 64, 10_000])
def test_nearest_neighbours_are_exact_at_any_grid_refinement(spark, tmp_path, crowd):
    rng = Random(0)
    # Clusters range from a single point to tens of kilometres wide, including at the pole and on the antimeridian.
    clusters = [
        (51, 4, 0),
        (51, 4.01, 1e-6),
        (51.02, 4, 1e-3),
        (51, 4, 0.2),
        (-30, 180, 0.05),
        (89.95, 0, 0.04),
    ]
    sites = []
    for site_id in range(420):
        lat, lon, half_width = rng.choice(clusters)
        lon_offset = rng.uniform(-half_width, half_width) / math.cos(math.radians(lat))
        sites.append(
            make_site(
                site_id,
                lat=lat + rng.uniform(-half_width, half_width),
                lon=(lon + lon_offset + 180) % 360 - 180,
            )
        )
    history = [
        {
            "site_id": site_id,
            "day": day(day_number),
            "precip_mm": None if rng.random() < null_rate else rng.randrange(99),
        }
        for day_number, null_rate in enumerate([0.1, 0.5, 0.97, 1])
        for site_id in range(425)
    ]
    input_dir = write_tables(tmp_path, sites=sites, site_history=history)
    estimates_df = estimate_missing_rain(
        *read_tables(spark, input_dir, "sites", "site_history"), crowd=crowd
    )
    assert_same_rows(
        estimates_df, run_sql(load_sql("fill_rain_from_neighbours"), input_dir)
    )
