"""URL filtering with allow and block rules, falling back to a logistic regression on character n-grams."""

import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import to_utf8_bytes
from lidowatch.llm.learning import LogisticModel, SparseRows, fit_logistic
from lidowatch.llm.texts import Texts, ranges, slice_by_size

ALLOW, BLOCK = "allow", "block"
# Cap the number of rules because they are broadcast.
MAX_RULES = 1_000_000
_NGRAM_SIZES = (3, 4, 5)
_FEATURES_PER_PART = 2**16
_SLICE_BYTES = 2**17


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ``host`` (ASCII-lowercased) and ``path`` of ``url``. Both are empty if it is null or lacks ``://``."""
    host, path = (
        F.ifnull(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def _with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path`` and a ``rule`` struct with the longest matching rule's ``name`` and ``verdict``, if any.

    Rules whose host has n labels are broadcast-joined on the last n labels of the page's host, which avoids shuffling
    the pages.
    """
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"give at most {MAX_RULES} rules, each with the verdict {ALLOW!r} or {BLOCK!r}"
        )
    rules_table = pa.table(
        {
            name: pa.array([getattr(rule, name) for rule in rules], pa.string())
            for name in UrlRule._fields
        }
    )
    rules_df = pages.sparkSession.createDataFrame(rules_table).withColumn(
        "name", F.concat("host", "path")
    )
    rule_structs = F.collect_list(
        F.struct(F.length("name").alias("length"), "verdict", "name", "path")
    )
    # Use random temporary column names to avoid collisions with the input columns.
    domain_col, rules_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    rules_by_domain = rules_df.groupBy(
        _ascii_lower(F.col("host")).alias(domain_col)
    ).agg(rule_structs.alias(rules_col))

    null_rule = F.lit(None).cast(rules_by_domain.schema[rules_col].dataType.elementType)
    result_df = with_host_and_path(pages).withColumn("rule", null_rule)
    for depth in sorted({rule.host.count(".") + 1 for rule in rules}):
        rules_at_depth = F.broadcast(
            rules_by_domain.filter(F.size(F.split(domain_col, r"\.")) == depth)
        )
        joined_df = result_df.join(
            rules_at_depth,
            F.substring_index("host", ".", -depth) == F.col(domain_col),
            "left",
        )
        matching_rules = F.filter(
            rules_col, lambda rule: F.col("path").startswith(rule["path"])
        )
        result_df = joined_df.withColumn(
            "rule", F.greatest("rule", F.array_max(matching_rules))
        ).drop(domain_col, rules_col)
    return result_df


def _extract_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Extract hashed n-gram features. Host and path have separate columns and scaling, so neither dominates."""
    rows, columns, values = [], [], []
    for part, texts in enumerate([Texts.of(hosts), Texts.of(paths)]):
        sizes = np.diff(texts.offsets)
        for ngram_size in _NGRAM_SIZES:
            counts = np.maximum(sizes - ngram_size + 1, 1)
            row_indices = np.repeat(np.arange(len(sizes)), counts)
            hashes = texts.hashes(
                ranges(texts.offsets[:-1], counts),
                np.minimum(sizes, ngram_size)[row_indices],
            )
            rows.append(row_indices)
            columns.append(
                (hashes % _FEATURES_PER_PART).astype(np.int64)
                + part * _FEATURES_PER_PART
            )
            values.append((counts**-0.5)[row_indices])
    return SparseRows(
        *map(np.concatenate, (rows, columns, values)),
        (len(hosts), 2 * _FEATURES_PER_PART),
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for rows that match a rule, as training data for generalizing a curated list."""
    return (
        _with_matching_rule(pages, rules)
        .select("url", (F.col("rule.verdict") == BLOCK).alias("blocked"))
        .dropna()
    )


def fit_url_model(
    labelled_df: DataFrame, max_rows: int = 5000, max_url_bytes: int = 1024
) -> LogisticModel:
    """Fit a model that predicts ``blocked`` from ``url``, using at most ``max_rows`` distinct rows.

    Rows with a null in either column or a URL longer than ``max_url_bytes`` are ignored. Without any training rows,
    every URL scores 0.5 and is allowed at the default threshold.
    """
    valid_df = labelled_df.select(
        "url", F.col("blocked").cast("boolean").cast("int")
    ).dropna()
    valid_df = valid_df.filter(F.octet_length("url") <= max_url_bytes).distinct()
    sample_df = with_host_and_path(
        valid_df.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows)
    )
    sample = sample_df.select(
        to_utf8_bytes("host").alias("host"),
        to_utf8_bytes("path").alias("path"),
        "blocked",
    ).toArrow()
    features = _extract_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    return fit_logistic(features, sample["blocked"].to_numpy(), penalty=0.1)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: LogisticModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to every row, without a shuffle.

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches, ``rule`` is null and
    the URL is blocked if it scores above ``threshold``. Null or empty URLs get an empty host and path and are scored
    normally, and long URLs are not truncated. Duplicate rows are preserved, and other columns pass through unchanged
    unless an added column has the same name.
    """

    @F.arrow_udf("double")
    def block_score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        scores = np.empty(len(hosts))
        for rows in slice_by_size(
            np.diff(Texts.of(hosts).offsets + Texts.of(paths).offsets), _SLICE_BYTES
        ):
            scores[rows] = model.probabilities(
                _extract_features(hosts[rows], paths[rows])
            )
        return pa.array(scores.round(6))

    rule = F.col("rule")
    score = block_score(to_utf8_bytes("host"), to_utf8_bytes("path"))
    verdict = F.coalesce(
        rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
    )
    output_columns = {"rule": rule["name"], "block_score": score, "verdict": verdict}
    return _with_matching_rule(pages, rules).withColumns(output_columns)
