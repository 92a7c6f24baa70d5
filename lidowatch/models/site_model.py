"""A pooled generalised linear model with per-site offsets, shrunk towards zero for sites with few samples."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.operators.shaping import empty_table
from lidowatch.sinks.workspace import materialize

# A small ridge penalty keeps the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-3


class Family(NamedTuple):
    """A GLM family with its link (``score_of``), inverse link (``mean_of``) and Fisher information."""

    name: str
    score_of: Callable[[float], float]
    mean_of: Callable[[Column], Column]
    information: Callable[[Column], Column]
    # Shrinkage strength: a site's offset is halved when its samples' total information equals this value.
    prior_information: float


def _logit(share: float) -> float:
    clipped = min(max(share, 0.01), 0.99)
    return math.log(clipped / (1 - clipped))


GAUSSIAN = Family(
    "gaussian", lambda mean: mean, lambda score: score, lambda mean: F.lit(1.0), 3.0
)
BINOMIAL = Family(
    "binomial",
    _logit,
    lambda score: 1 / (1 + F.exp(-score)),
    lambda p: p * (1 - p),
    3.0,
)


class FeatureRange(NamedTuple):
    """The minimum, mean and maximum of a feature in the training data."""

    low: float
    mean: float
    high: float

    def applied_to(self, name: str) -> Column:
        """Impute nulls with the mean and clip the feature to its training range to prevent extrapolation."""
        return F.least(
            F.greatest(F.coalesce(name, F.lit(self.mean)), F.lit(self.low)),
            F.lit(self.high),
        )


@dataclass(frozen=True)
class SiteModel:
    """A fitted model, with coefficients held on the driver and offsets in a DataFrame with one row per site."""

    family: Family
    ranges: Mapping[str, FeatureRange]
    intercept: float
    coefficients: Mapping[str, float]
    site_offsets: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], family: Family
    ) -> "SiteModel":
        """Fit on rows with ``site_id``, a non-null double ``label`` and the features, which may be null."""
        examples = materialize(
            examples.select("site_id", "label", *features), "examples"
        )
        column_stats = examples.agg(
            *[
                F.struct(F.min(name), F.avg(name), F.max(name))
                for name in ["label", *features]
            ]
        )
        label_stats, *feature_stats = (
            FeatureRange(*values) for values in column_stats.first()
        )
        ranges = {
            name: stats
            for name, stats in zip(features, feature_stats)
            if stats.low != stats.high
        }

        intercept = family.score_of(label_stats.mean or 0.0)
        coefficients = {}
        if ranges and label_stats.low != label_stats.high:
            imputed = examples.withColumns(
                {name: stats.applied_to(name) for name, stats in ranges.items()}
            )
            vectors = VectorAssembler(
                inputCols=list(ranges), outputCol="features"
            ).transform(imputed)
            glm = GeneralizedLinearRegression(
                family=family.name, regParam=_RIDGE_PENALTY, tol=1e-3
            ).fit(vectors)
            intercept = glm.intercept
            coefficients = dict(zip(ranges, glm.coefficients.tolist()))

        empty_offsets = empty_table(
            examples.sparkSession, "site_id bigint, site_offset double"
        )
        pooled_model = cls(family, ranges, intercept, coefficients, empty_offsets)
        expected = family.mean_of(pooled_model._score())
        offset = F.sum(F.col("label") - expected) / (
            F.sum(family.information(expected)) + family.prior_information
        )
        return replace(
            pooled_model,
            site_offsets=examples.groupBy("site_id").agg(offset.alias("site_offset")),
        )

    def _score(self) -> Column:
        terms = [
            self.ranges[name].applied_to(name) * weight
            for name, weight in self.coefficients.items()
        ]
        return sum(terms, F.lit(self.intercept))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Sites not seen in training fall back to the pooled model."""
        prediction = self.family.mean_of(self._score() + F.zeroifnull("site_offset"))
        return (
            df.join(self.site_offsets, "site_id", "left")
            .withColumn(output_col, prediction)
            .drop("site_offset")
        )
