"""Normalization, validation and upserting of sample form submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_FIELDS, SAMPLE_TYPES, SAMPLE_VALUES, SITE_DAY_KEYS
from lidowatch.functions.arrays import array_tail
from lidowatch.functions.clock import parse_date
from lidowatch.functions.numbers import decimal_places, parse_number
from lidowatch.functions.samples import to_sample_columns, parse_sample
from lidowatch.functions.text import trim_whitespace
from lidowatch.operators.blocks import with_quantile_blocks, with_lag_and_lead
from lidowatch.operators.merge import first_per_key, upsert, anti_join
from lidowatch.operators.shaping import with_columns_evaluated_once

# Decimal places allowed by the form's inputs. All other numeric fields are integers.
FORM_DECIMAL_PLACES = {
    "focus_temp_c": 1,
    "microcystins_ug_l": 2,
    "ref1_temp_c": 1,
    "ref2_temp_c": 1,
    "ref3_temp_c": 1,
}


def normalize(submissions: DataFrame) -> DataFrame:
    """Return ``seq``, ``site_id``, the 16 trimmed ``cells``, and either the parsed ``day`` or a rejection ``reason``."""
    day_text = trim_whitespace(F.col("day"))
    day = parse_date(day_text)
    return submissions.select(
        "seq",
        "site_id",
        F.transform(F.array(SAMPLE_FIELDS), trim_whitespace).alias("cells"),
        day.alias("day"),
        F.when(day_text == "", "missing")
        .when(day.isNull(), "bad_date")
        .alias("reason"),
    )


def accepted_submissions(submissions: DataFrame) -> DataFrame:
    """Return the normalized submissions with a valid date, which is the only requirement for saving."""
    return normalize(submissions).filter(F.isnotnull("day")).drop("reason")


def rejected_submissions(submissions: DataFrame) -> DataFrame:
    """Return the distinct submissions without a valid date, with their trimmed fields and rejection ``reason``."""
    rejected = normalize(submissions).filter(F.isnull("day"))
    return rejected.select(
        "seq", "site_id", *to_sample_columns(F.col("cells")), "reason"
    ).distinct()


def _latest_submissions(submissions: DataFrame) -> DataFrame:
    return first_per_key(
        accepted_submissions(submissions), SITE_DAY_KEYS, F.desc("seq")
    )


def latest_submitted_samples(submissions: DataFrame) -> DataFrame:
    """Return the latest accepted submission per site and day in the samples table schema, plus its ``seq``."""
    parsed = with_columns_evaluated_once(
        _latest_submissions(submissions), sample=parse_sample(F.col("cells"))
    )
    return parsed.select("site_id", "sample.*", "seq")


def upsert_into_table(samples: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert the latest submission per site and day into ``samples``, replacing matching rows entirely."""
    return upsert(samples, latest_submitted_samples(submissions), SITE_DAY_KEYS, "seq")


def unapplied_submissions(submissions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest accepted submission per site and day, unless ``applied`` has an equal or higher ``seq``."""
    joined = _latest_submissions(submissions).join(
        applied.withColumnRenamed("seq", "applied_seq"), SITE_DAY_KEYS, "left"
    )
    return joined.filter("applied_seq is null or seq > applied_seq").drop("applied_seq")


def upsert_into_files(file_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` from ``unapplied_submissions`` into the raw sample file rows, by site and day.

    Existing rows keep their ``pos``, the sort key for rows of the same day. New rows have a null ``pos``.
    """
    new_rows = updates.select("site_id", *to_sample_columns(F.col("cells")))
    return anti_join(file_rows, new_rows, SITE_DAY_KEYS).unionByName(
        new_rows, allowMissingColumns=True
    )


def merge_manual_edits(
    saved_rows: DataFrame, previous_source: DataFrame, current_source: DataFrame
) -> DataFrame:
    """Three-way merge raw file rows: take days edited in the source from ``current_source``, the rest from ``saved_rows``."""
    deltas = current_source.withColumn("change", F.lit(1)).union(
        previous_source.withColumn("change", F.lit(-1))
    )
    edited = (
        deltas.groupBy("site_id", *SAMPLE_FIELDS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    return anti_join(saved_rows, edited, SITE_DAY_KEYS).unionByName(
        current_source.join(edited, SITE_DAY_KEYS, "left_semi")
    )


def find_domain_violations(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and field that violates the form's input constraints, with the ``problem``."""
    field = F.col("field")
    entered_value = F.col("entered")
    fields = F.arrays_zip(
        F.lit(SAMPLE_FIELDS).alias("field"),
        F.col("cells").alias("entered"),
        F.lit([FORM_DECIMAL_PLACES.get(name, 0) for name in SAMPLE_TYPES]).alias(
            "allowed_places"
        ),
    )
    number = parse_number(entered_value)
    exceeds_precision = decimal_places(entered_value) > F.col("allowed_places")
    problem = (
        F.when(field == "day", F.col("reason"))
        .when((field == "notes") | (entered_value == ""), None)
        .when(number.isNull(), "not_number")
        .when(
            (field == "cyano_observed") & (exceeds_precision | ~number.isin(0, 1)),
            "bad_flag",
        )
        .when(exceeds_precision, "off_step")
    )
    unpivoted = normalize(submissions).select(
        "seq", "site_id", "reason", F.inline(fields)
    )
    violations = with_columns_evaluated_once(unpivoted, problem=problem).filter(
        F.isnotnull("problem")
    )
    return violations.select("seq", "field", "site_id", "entered", "problem").distinct()


def build_version_history(submissions: DataFrame) -> DataFrame:
    """Return every version of each sample, with its changed fields and the ``seq`` that superseded it.

    A faulty client can resubmit one sample indefinitely, so versions are numbered in blocks of ``seq`` to avoid skew.
    """
    versions = (
        accepted_submissions(submissions)
        .withColumn("cells", array_tail(F.col("cells")))
        .distinct()
    )
    with_neighbors = with_lag_and_lead(
        with_quantile_blocks(versions, "seq", submissions),
        SITE_DAY_KEYS,
        "seq",
        "cells",
    )
    previous_cells = F.coalesce(
        "previous", F.array_repeat(F.lit(""), len(SAMPLE_VALUES))
    )
    field_pairs = F.arrays_zip(
        F.lit(SAMPLE_VALUES).alias("name"),
        previous_cells.alias("old"),
        F.col("cells").alias("new"),
    )
    return with_neighbors.withColumn(
        "changes", F.filter(field_pairs, lambda field: field["old"] != field["new"])
    ).select(
        "seq",
        *SITE_DAY_KEYS,
        F.col("number").cast("int").alias("version"),
        F.col("next").alias("replaced_by"),
        F.array_join("changes.name", ",").alias("changed_fields"),
        F.size(F.filter("changes.new", lambda text: text == "")).alias("erased_fields"),
    )
