"""Tests for connected components of sites that share stations."""

from random import Random

import pytest

from lidowatch.operators.components import find_station_groups
from lidowatch.session import temporary_settings
from tests.building import make_series, make_site
from tests.comparing import rows


@pytest.fixture(params=[2, 10_000], ids=["across batches", "within a batch"])
def batch_rows(spark, request):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


@pytest.mark.usefixtures("batch_rows")
def test_long_chain_and_high_degree_station_each_form_one_component(table):
    site_ids = Random(0).sample(range(-500, 500), 301)
    chain_ids = site_ids[:200]
    star_ids = site_ids[200:300]
    isolated_id = site_ids[300]
    unknown_id = 1000
    config = [
        *[
            make_series(site_id, "level", f"link {index}")
            for index, site_id in enumerate(chain_ids)
        ],
        *[
            make_series(site_id, "discharge", f"link {index + 1}")
            for index, site_id in enumerate(chain_ids)
        ],
        *[
            make_series(site_id, prefix, "busy")
            for site_id in star_ids
            for prefix in ("level", "discharge")
        ],
        make_series(unknown_id, "level", "busy"),
        make_series(unknown_id, "discharge", "link 0"),
    ]
    groups_df = find_station_groups(
        table("sites", [*map(make_site, site_ids)]), table("series_config", config)
    )
    assert rows(groups_df) == sorted(
        [
            *[(site_id, min(chain_ids), 200, 201) for site_id in chain_ids],
            *[(site_id, min(star_ids), 100, 1) for site_id in star_ids],
            (isolated_id, isolated_id, 1, 0),
        ]
    )
