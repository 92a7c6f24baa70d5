"""Classify inland bathing water according to the EU Bathing Water Directive (2006/7/EC, Annexes I and II).

The result is indicative: an official assessment also limits samples to the bathing season and may exclude
those taken during short-term pollution.
"""

from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import INDICATOR_BACTERIA

ASSESSED_YEARS = 4
MIN_SAMPLES = 16

# The z-scores that the directive specifies for each percentile of the log counts.
_PERCENTILE_Z_SCORES = {90: 1.282, 95: 1.65}


class _QualityClass(NamedTuple):
    name: str
    percentile: int
    limits: dict[str, int]


# The directive's limits for inland waters in colonies per 100 ml, best class first.
_QUALITY_CLASSES = [
    _QualityClass("excellent", 95, {"ecoli": 500, "enterococci": 200}),
    _QualityClass("good", 95, {"ecoli": 1000, "enterococci": 400}),
    _QualityClass("sufficient", 90, {"ecoli": 900, "enterococci": 330}),
]


def classify_water_quality(samples: DataFrame, run_date: date) -> DataFrame:
    """Compute log-normal percentiles and a ``quality`` class for each site sampled in the last four calendar years.

    A site with fewer than 16 valid counts for either indicator is ``unclassified``. A count of 0 is treated as 1.
    """
    aggregates = []
    for indicator in INDICATOR_BACTERIA:
        count = F.col(f"focus_{indicator}")
        log_count = F.when(count >= 0, F.log10(F.greatest(count, F.lit(1))))
        aggregates.append(F.count(log_count).alias(f"{indicator}_samples"))
        aggregates += [
            F.pow(10, F.avg(log_count) + z_score * F.stddev(log_count)).alias(
                f"{indicator}_p{percentile}"
            )
            for percentile, z_score in _PERCENTILE_Z_SCORES.items()
        ]

    quality = F.when(
        F.least(*[f"{indicator}_samples" for indicator in INDICATOR_BACTERIA])
        < MIN_SAMPLES,
        "unclassified",
    )
    for name, percentile, limits in _QUALITY_CLASSES:
        # Round so that floating-point error cannot fail a site whose counts all equal the limit.
        within_limits = [
            F.round(f"{indicator}_p{percentile}", 6) <= limit
            for indicator, limit in limits.items()
        ]
        quality = quality.when(reduce(and_, within_limits), name)

    assessed_samples = samples.filter(
        F.col("day").between(date(run_date.year - ASSESSED_YEARS + 1, 1, 1), run_date)
    )
    return (
        assessed_samples.groupBy("site_id")
        .agg(*aggregates)
        .withColumn("quality", quality.otherwise("poor"))
    )
