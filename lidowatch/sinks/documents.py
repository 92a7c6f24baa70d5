"""Readers for published documents, stored as UTF-8 JSON Lines with one site's document per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_TYPES, STORED_MEASURES
from lidowatch.operators.rain import TRAILING_ROWS
from lidowatch.schemas import to_ddl
from lidowatch.sinks.site_files import read_manifest_files
from lidowatch.vocabulary import ENGLISH, Vocabulary

DAILY_TYPES = {
    "day": "date",
    **dict.fromkeys([*STORED_MEASURES, *TRAILING_ROWS], "double"),
    **SAMPLE_TYPES,
    "wind_dir_label": "string",
}


def read_documents(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read ``serialize`` output as ``site_id``, ``body`` and ``file``. Each line must start with its site ID."""
    site_id = F.regexp_extract("value", r'\A\{"site_id":(-?[0-9]+),', 1).cast("bigint")
    lines_df = spark.read.text(folders, recursiveFileLookup=True)
    return lines_df.select(site_id, "value", "_metadata.file_path").toDF(
        "site_id", "body", "file"
    )


def parse_daily_rows(
    documents_df: DataFrame, words: Vocabulary = ENGLISH, *extra_cols: str
) -> DataFrame:
    """Parse the full daily table from documents written by this library, failing on malformed input."""
    entry_ddl = to_ddl(
        {words[name]: data_type for name, data_type in DAILY_TYPES.items()}
    )
    document = F.from_json(
        "body", f"{words['daily']} array<struct<{entry_ddl}>>", {"mode": "FAILFAST"}
    )
    return documents_df.select(
        "site_id", F.inline(document[words["daily"]]), *extra_cols
    ).toDF("site_id", *DAILY_TYPES, *extra_cols)


def read_manifest_daily_rows(
    manifest_df: DataFrame, folder: str, words: Vocabulary = ENGLISH
) -> DataFrame:
    """Read the daily rows from the document files listed in a manifest, with each file's ``path``."""
    return parse_daily_rows(
        read_manifest_files(manifest_df, folder).withColumnRenamed("content", "body"),
        words,
        "path",
    )
