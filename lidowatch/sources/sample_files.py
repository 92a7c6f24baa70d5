"""Parse manually maintained sample files, given as one row per file with ``site_id`` and ``content``.

The entry form reads columns by position and keeps every cell as a string. The daily job reads them by header
name and casts the cells. Each file is parsed within its own row, so neither reader needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_FIELDS
from lidowatch.functions.arrays import array_tail
from lidowatch.functions.clock import parse_date
from lidowatch.functions.csv_text import parse_csv_record, split_csv_records
from lidowatch.functions.samples import to_sample_columns, parse_sample
from lidowatch.functions.text import fill_empty
from lidowatch.operators.shaping import with_columns_evaluated_once, explode_records
from lidowatch.vocabulary import ENGLISH, Vocabulary

LISTED_MEASURES = ["focus_temp_c", "focus_ecoli", "focus_enterococci"]


def _parse_header_and_rows(files: DataFrame) -> DataFrame:
    """Parse ``content`` into ``header`` (null if the file has no records) and ``rows`` (an array of cell arrays)."""
    parsed_df = with_columns_evaluated_once(
        files,
        records=F.transform(split_csv_records(F.col("content")), parse_csv_record),
    )
    records = F.col("records")
    return parsed_df.withColumns(
        {"header": F.get(records, 0), "rows": array_tail(records)}
    ).drop("content", "records")


def _explode_text_rows(files: DataFrame, records: Column) -> DataFrame:
    exploded_df = files.select(
        "site_id", F.posexplode(records).alias("index", "record")
    )
    parsed_df = with_columns_evaluated_once(
        exploded_df, cells=parse_csv_record(F.col("record"))
    )
    return parsed_df.select(
        "site_id", (F.col("index") + 1).alias("pos"), *to_sample_columns(F.col("cells"))
    )


def parse_rows_by_position(files: DataFrame) -> DataFrame:
    """Parse each data row into the 16 sample fields as strings, padded or truncated, with its ``pos`` in the file."""
    return _explode_text_rows(files, array_tail(split_csv_records(F.col("content"))))


def format_listing(df: DataFrame) -> DataFrame:
    """Format string rows for the entry form's listing, replacing blank measures with a dash."""
    measures = [fill_empty(F.col(name)).alias(name) for name in LISTED_MEASURES]
    return df.select("site_id", "pos", "day", *measures, "notes")


def tail_rows(files: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` data rows of each file as strings, with ``pos`` 1 for the final row."""
    return _explode_text_rows(
        files,
        F.slice(F.reverse(array_tail(split_csv_records(F.col("content")))), 1, count),
    )


def decode_sample_files(files: DataFrame, words: Vocabulary = ENGLISH) -> DataFrame:
    """Replace each file's content with its typed ``samples``, or with a rejection ``reason``.

    Columns are matched by name in any order. A file without a day column has no samples. A single unparseable day
    rejects the whole file as ``bad_day``, since it usually means that the columns are misaligned.
    """
    header_names = F.lit([words[name] for name in SAMPLE_FIELDS])
    # A missing column gets index -1, for which ``get`` returns null.
    indexes = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    indexed_df = with_columns_evaluated_once(
        _parse_header_and_rows(files), indexes=indexes
    )
    day_index = F.get("indexes", 0)

    def has_invalid_day(row: Column) -> Column:
        day = F.get(row, day_index)
        return (day != "") & parse_date(day).isNull()

    validated_df = with_columns_evaluated_once(
        indexed_df, reason=F.when(F.exists("rows", has_invalid_day), "bad_day")
    )
    reordered_rows = F.transform(
        "rows", lambda row: F.transform("indexes", lambda index: F.get(row, index))
    )
    samples = F.when(
        F.isnull("reason") & (day_index >= 0), F.transform(reordered_rows, parse_sample)
    )
    return with_columns_evaluated_once(validated_df, samples=samples).select(
        *files.drop("content").columns, "samples", "reason"
    )


def explode_samples(decoded: DataFrame, *keep: str) -> DataFrame:
    """Explode accepted files into one typed row per sample with its ``pos``, keeping duplicate and null days."""
    return explode_records(decoded, "samples", ["site_id", *keep])


def audit_files(files: DataFrame) -> DataFrame:
    """Return per-file data quality metrics that indicate where positional and header-based parsing would differ."""
    header = F.col("header")
    parsed_days = F.transform("rows", lambda row: parse_date(F.get(row, 0)))
    parsed_df = with_columns_evaluated_once(
        _parse_header_and_rows(files), days=F.array_compact(parsed_days)
    )
    layout = (
        F.when(header.isNull(), "empty")
        .when(header == F.lit(SAMPLE_FIELDS), "standard")
        .when(~F.array_contains(header, "day"), "no_day")
        .otherwise("other")
    )
    return parsed_df.select(
        "site_id",
        layout.alias("layout"),
        F.size("rows").alias("data_rows"),
        F.size(F.filter("rows", lambda row: F.size(row) < F.size(header))).alias(
            "short_rows"
        ),
        F.size(F.filter("rows", lambda row: F.size(row) > F.size(header))).alias(
            "long_rows"
        ),
        (F.size("rows") - F.size("days")).alias("bad_days"),
        (F.size("days") - F.size(F.array_distinct("days"))).alias("repeated_days"),
        (F.sort_array("days") == F.col("days")).alias("in_order"),
    )
