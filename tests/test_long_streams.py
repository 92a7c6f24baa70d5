"""Tests that state size and write amplification stay bounded in long-running streams."""

from collections import Counter

import pytest

from lidowatch.sources.tables import stream_table
from lidowatch.streaming.gauges import LockLevelJoin
from lidowatch.streaming.samples import SampleUpserts
from tests.building import (
    timestamp_at,
    day,
    write_stream_file,
    with_sequential_ids,
    make_reading,
    write_tables,
)
from tests.comparing import rows

pytestmark = pytest.mark.usefixtures("quick_plans")


def test_single_site_batches_do_not_rewrite_other_partitions(spark, tmp_path):
    def make_submission(seq: int, site_id: int) -> dict:
        return {
            "seq": seq,
            "site_id": site_id,
            "day": "2026-10-01",
            "focus_ecoli": str(seq),
        }

    job = SampleUpserts(spark, str(tmp_path / "out"), write_tables(tmp_path / "data"))
    write_stream_file(
        tmp_path / "feed",
        job.feed,
        [make_submission(site_id, site_id) for site_id in range(100)],
    )
    for seq in range(100, 140):
        write_stream_file(tmp_path / "feed", job.feed, [make_submission(seq, 0)])
    job.start(
        stream_table(spark, str(tmp_path / "feed"), job.feed, files_per_batch=1),
        partitions=1,
    ).awaitTermination()

    (_, hot_partition_writes), *other_partitions = Counter(
        path.name for path in tmp_path.glob("out/*/water_samples*/part=*")
    ).most_common()
    assert hot_partition_writes == 41 + 2 and {
        writes for _, writes in other_partitions
    } == {1}
    assert (
        len(job.result().inputFiles())
        < len(other_partitions) + job.samples.compact_every
    )
    write_tables(
        tmp_path / "data",
        water_samples=[{"site_id": site_id, "day": day(1)} for site_id in (0, 500)],
    )
    assert dict(rows(job.result(), "site_id", "focus_ecoli")) == {
        n: n for n in range(100)
    } | {0: 139, 500: None}


def test_lock_level_state_expires_by_per_site_watermark(spark, tmp_path):
    def make_level_readings(
        week: int, site_id: int, clock_skew_days: int
    ) -> list[dict]:
        """Build a week of readings. Downstream levels arrive exactly two days after their upstream match, so some pairs span batches."""
        return [
            make_reading(
                timestamp_at(day_number - lag_days),
                1,
                prefix,
                site_id,
                received_at=timestamp_at(day_number + clock_skew_days),
            )
            for day_number in range(7 * week, 7 * week + 7)
            for prefix, lag_days in [("upstream_level", 0), ("downstream_level", 2)]
        ]

    job = LockLevelJoin(spark, str(tmp_path / "out"))
    state_sizes = []
    batches = []
    for week in range(31):
        unmatched_reading = make_reading(
            timestamp_at(-500),
            1,
            "upstream_level",
            0,
            received_at=timestamp_at(7 * week + 5000 * (week == 3)),
        )
        records = with_sequential_ids(
            [
                *make_level_readings(week, 0, 0),
                *make_level_readings(week, 1, 3000),
                unmatched_reading,
            ],
            "reading_id",
        )
        batches.append(
            [
                record | {"reading_id": 100 * week + record["reading_id"]}
                for record in records
            ]
        )
    batches[-1].append(batches[0][0])
    for batch_group in (batches[:16], batches[16:]):
        for batch in batch_group:
            write_stream_file(tmp_path / "feed", job.feed, batch)
        stream_df = stream_table(
            spark, str(tmp_path / "feed"), job.feed, files_per_batch=1
        )
        job.start(stream_df, partitions=1).awaitTermination()
        state_sizes.append(job.levels.read().count())

    assert state_sizes[0] == state_sizes[1] < 4 * len(batches[0])
    assert rows(job.result(), "site_id", "instant") == [
        (site_id, timestamp_at(n)) for site_id in (0, 1) for n in range(215)
    ]
    assert rows(job.late_readings(), "reading_id") == [(1,)]
