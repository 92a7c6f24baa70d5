"""Tests for the bacteria and bloom reports, using hand-computed expected results."""

from lidowatch.operators import bathing_classes, water_quality
from tests.building import day
from tests.comparing import rows


def test_worst_bacterial_indicator_determines_quality_class(table):
    counts_by_class = {
        "excellent": [(500, 200)] * 16,
        "good": [(0, 201)] * 16,
        "sufficient": [(10, 1), (500, 1)] * 32,
        "poor": [(1001, 1)] * 16,
        "unclassified": [(1, 1)] * 15 + [(1, -1)],
    }
    samples = [
        {
            "site_id": site_id,
            "day": day(-offset),
            "focus_ecoli": ecoli,
            "focus_enterococci": enterococci,
        }
        for site_id, counts in enumerate(counts_by_class.values())
        for offset, (ecoli, enterococci) in enumerate(counts)
    ]
    samples += [
        {"site_id": 0, "day": out_of_range_day, "focus_ecoli": 9000}
        for out_of_range_day in (day(-1500), day(32))
    ]
    classes_df = bathing_classes.classify_water_quality(
        table("water_samples", samples), day(31)
    )
    assert rows(classes_df, "site_id", "quality") == list(enumerate(counts_by_class))


def test_bloom_episode_ends_only_on_clear_sample(table):
    observations = [
        (0, 9.0),
        (1, 2.0),
        (2, 50.0),
        (None, None),
        (1, None),
        (0, 7.0),
        (0, None),
        (1, None),
    ]
    samples = [
        {
            "site_id": 1,
            "day": day(day_number),
            "cyano_observed": flag,
            "microcystins_ug_l": toxin,
        }
        for day_number, (flag, toxin) in enumerate(observations, 1)
    ]
    assert rows(water_quality.bloom_episodes(table("water_samples", samples))) == [
        (1, day(2), day(5), 2, 2.0, day(6)),
        (1, day(8), day(8), 1, None, None),
    ]


def test_conditions_join_looks_back_at_most_three_days_and_never_forward(table):
    history_df = table("site_history", [{"site_id": 1, "day": day(2), "precip_mm": 1}])
    samples_df = table(
        "water_samples",
        [{"site_id": 1, "day": day(day_number)} for day_number in (1, 2, 5, 6)],
    )
    assert rows(
        water_quality.with_conditions(samples_df, history_df),
        "day",
        "conditions_day",
        "days_since_rain",
    ) == [
        (day(1), None, None),
        (day(2), day(2), 0),
        (day(5), day(2), 3),
        (day(6), None, 4),
    ]
