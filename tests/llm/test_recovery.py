"""Test that multi-stage jobs return the same rows when some shuffle output is lost mid-run."""

import pytest

import corpus_pipeline
from lidowatch.llm import queries
from lidowatch.llm.corpus import read_corpus_table
from lidowatch.session import temporary_settings
from tests.comparing import assert_same_rows, data_dir
from tests.faults import simulate_shuffle_loss

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Repartition each shared table into several files so that only some tasks lose their output."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        read_corpus_table(spark, data_dir("sf0.01"), name).repartition(4).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_duplicates,
        queries.source_divergence,
        queries.embedding_clusters,
        corpus_pipeline.run,
    ],
)
def test_shuffle_output_loss_does_not_change_results(spark, split_dir, job):
    expected = job(spark, data_dir("sf0.01")).toArrow()
    with temporary_settings(spark, MANY_TASKS_CONF), simulate_shuffle_loss(
        spark
    ) as lost_outputs:
        assert_same_rows(job(spark, split_dir), expected)
    assert lost_outputs and expected.num_rows
