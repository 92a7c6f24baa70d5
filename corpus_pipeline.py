"""From raw documents to a training mix: toxicity, common lines, near duplicates, benchmark passages, source weights.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null and empty texts pass every filter but are never sampled by the mixing stage, which
counts words. From the second stage on, rows with a null ``doc_id`` are dropped and rows with the same ``doc_id`` are
treated as one document. Long texts are not truncated, extra columns pass through, and empty input gives empty output.

Run it as ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.llm.corpus import bucketed_staging_tables, read_corpus_table
from lidowatch.llm.decontamination import drop_contaminated
from lidowatch.llm.jaccard import drop_near_duplicates
from lidowatch.llm.lines import drop_common_lines
from lidowatch.llm.mixing import DataMixture, assign_cyclic_weights
from lidowatch.llm.queries import SOURCE_WEIGHTS, fit_moderation_chain
from lidowatch.llm.toxicity import drop_toxic
from lidowatch.session import build_session
from lidowatch.sinks.workspace import new_work_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a moderation chain fitted on the labels in ``sf_dir``. Ties are kept."""
    return drop_toxic(docs, fit_moderation_chain(spark, sf_dir), reject=["toxic"])


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence so one copy remains.

    Documents that become empty are dropped, and ``n_chars`` is recomputed if present.
    """
    cleaned_df = drop_common_lines(docs, keep_first=True, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of near duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which passages from the benchmark in ``sf_dir`` make up at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order: one row per document draw, with its ``epoch`` and ``position`` in words."""
    return DataMixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).rows()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with bucketed_staging_tables(spark) as write_staging:
        for _, stage in filter_stages:
            docs = write_staging(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            output_dir or new_work_folder(spark, "mix"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new Parquet folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
