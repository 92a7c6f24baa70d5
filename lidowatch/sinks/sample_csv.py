"""Read and write samples as UTF-8 CSV with standard quoting. The files are editable and round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_FIELDS, SITE_DAY_KEYS
from lidowatch.functions.csv_text import format_csv_record
from lidowatch.operators.shaping import repartition_by_keys
from lidowatch.schemas import TABLE_SCHEMAS
from lidowatch.vocabulary import ENGLISH, Vocabulary

# Override Spark's defaults, which escape with backslashes and trim whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_samples(samples_df: DataFrame, path: str) -> None:
    """Write typed samples to a new folder. Each file holds multiple sites, sorted by site and day."""
    sorted_df = (
        samples_df.select("site_id", *SAMPLE_FIELDS)
        .repartition("site_id")
        .sortWithinPartitions(*SITE_DAY_KEYS)
    )
    sorted_df.write.option("maxRecordsPerFile", 0).csv(
        path, emptyValue="", **_CSV_OPTIONS
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_samples``, numbering each site's rows in file order as ``pos``.

    A header or value that does not match the schema raises an error instead of producing nulls.
    """
    samples_df = spark.read.csv(
        path,
        TABLE_SCHEMAS["water_samples"],
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
    file_order_window = Window.partitionBy("site_id").orderBy("line")
    numbered_df = samples_df.withColumn("line", F.monotonically_increasing_id())
    return numbered_df.withColumn("pos", F.row_number().over(file_order_window)).drop(
        "line"
    )


def with_csv_content(
    sites_df: DataFrame, samples_df: DataFrame, words: Vocabulary = ENGLISH
) -> DataFrame:
    """Add each site's CSV ``content``: a header and 16-field rows sorted by day, then by ``pos`` if present."""
    sort_cols = [name for name in ("day", "pos") if name in samples_df.columns]
    line = format_csv_record(
        F.array(*[F.col(name).cast("string") for name in SAMPLE_FIELDS])
    ).alias("line")
    lines = F.sort_array(F.collect_list(F.struct(*sort_cols, line)))["line"].alias(
        "lines"
    )
    files_df = sites_df.join(
        repartition_by_keys(samples_df, "site_id").groupBy("site_id").agg(lines),
        "site_id",
        "left",
    )
    header = F.lit(",".join(words[name] for name in SAMPLE_FIELDS))
    return files_df.withColumn(
        "content", F.concat_ws("\n", header, "lines", F.lit(""))
    ).drop("lines")
