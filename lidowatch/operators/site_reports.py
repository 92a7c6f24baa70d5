"""Per-site summaries of the daily history table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions.clock import to_local_date
from lidowatch.functions.numbers import decimal_difference, decimal_sum
from lidowatch.functions.statistics import safe_corr, has_multiple_values
from lidowatch.functions.weather import to_compass_point
from lidowatch.operators.merge import first_per_key, top_n_per_key
from lidowatch.operators.rain import TRAILING_ROWS, WET_DAY_THRESHOLD_MM


def wind_direction_distribution(history: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per site and compass point."""
    by_direction = history.groupBy(
        "site_id", to_compass_point(F.col("wind_dir_deg")).alias("wind_dir_label")
    ).agg(
        F.count("*").alias("days"),
        F.avg("wind_max_kmh").alias("mean_wind_kmh"),
        F.max("wind_max_kmh").alias("top_wind_kmh"),
    )
    share = F.col("days") / F.sum("days").over(Window.partitionBy("site_id"))
    return by_direction.select(
        "site_id",
        "wind_dir_label",
        "days",
        share.alias("share"),
        "mean_wind_kmh",
        "top_wind_kmh",
    )


def summarize_by_period(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Summarize weather, discharge and sampling per site by month, by year and overall.

    Rows are pre-aggregated by month, then rolled up into the yearly and overall results.
    """
    mean_cols = ["temp_mean_c", "discharge_mean"]
    history_rows = history.select(
        *SITE_DAY_KEYS, "precip_mm", *mean_cols, F.lit(True).alias("is_stored")
    )
    combined = history_rows.unionByName(
        samples.select(*SITE_DAY_KEYS, "focus_ecoli"), allowMissingColumns=True
    )
    monthly = combined.groupBy(
        "site_id", F.trunc("day", "month").cast("string").alias("month")
    ).agg(
        F.count("is_stored").alias("days"),
        F.count_if(F.col("precip_mm") >= WET_DAY_THRESHOLD_MM).alias("wet_days"),
        *[decimal_sum(name).alias(name) for name in ["precip_mm", *mean_cols]],
        *[F.count(name).alias(f"{name}_days") for name in mean_cols],
        F.count_if(F.isnull("is_stored")).alias("samples"),
        F.max("focus_ecoli").alias("max_ecoli"),
    )
    periods = F.array(
        F.substring_index("month", "-", 2),
        F.substring_index("month", "-", 1),
        F.lit("all"),
    )
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("site_id", "period")
        .agg(
            F.sum("days").alias("days"),
            F.sum("wet_days").alias("wet_days"),
            decimal_sum("precip_mm").alias("precip_mm"),
            *[
                F.try_divide(decimal_sum(name), F.sum(f"{name}_days")).alias(name)
                for name in mean_cols
            ],
            F.sum("samples").alias("samples"),
            F.max("max_ecoli").alias("max_ecoli"),
        )
    )


def level_response_by_lag(
    history: DataFrame, max_lag: int = 3, min_pairs: int = 30
) -> DataFrame:
    """Compute the correlation and regression slope of daily water level change on lagged rainfall, per site and lag."""
    site_window = Window.partitionBy("site_id").orderBy("day_number")

    def lag_by_days(column: str, days: int) -> Column:
        return F.max(column).over(site_window.rangeBetween(-days, -days))

    level_changes = history.withColumn("day_number", F.unix_date("day")).select(
        "site_id",
        decimal_difference("level_mean", lag_by_days("level_mean", 1)).alias("rise"),
        F.array(*[lag_by_days("precip_mm", lag) for lag in range(max_lag + 1)]).alias(
            "rain_by_lag"
        ),
    )
    return (
        level_changes.select(
            "site_id", "rise", F.posexplode("rain_by_lag").alias("lag_days", "rain")
        )
        .filter(F.isnotnull("rise") & F.isnotnull("rain"))
        .groupBy("site_id", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            safe_corr("rain", "rise").alias("correlation"),
            F.when(
                has_multiple_values("rain") & has_multiple_values("rise"),
                F.regr_slope("rise", "rain"),
            ).alias("rise_per_mm"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def build_status_board(
    sites: DataFrame,
    history: DataFrame,
    samples: DataFrame,
    forecast_issues: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return one row per site as of ``run_date``, with its latest sample, recent rainfall and next-day rain forecast."""
    today = F.lit(run_date)
    on_or_before_today = F.col("day") <= today
    newest_first = F.desc("day")
    latest_sample = first_per_key(
        samples.filter(on_or_before_today), ["site_id"], newest_first
    ).select(
        "site_id",
        F.col("day").alias("sampled_on"),
        F.datediff(today, "day").alias("sample_age_days"),
        "focus_temp_c",
        "focus_ecoli",
        "cyano_observed",
    )
    recent_days = top_n_per_key(
        history.filter(on_or_before_today),
        ["site_id"],
        [newest_first],
        TRAILING_ROWS["precip_72h_mm"],
        "place",
    )
    recent_rain = recent_days.groupBy("site_id").agg(
        F.max("day").alias("stored_through"),
        decimal_sum("precip_mm", places=1).alias("precip_72h_mm"),
    )
    # Nulls sort first, so the max struct holds the latest forecast's amount for tomorrow, if it has one.
    tomorrow_precip = F.when(
        F.datediff("day", today) == 1, F.col("precipitation_sum")
    ).alias("amount")
    forecast = (
        forecast_issues.filter(to_local_date("issued_at") <= today)
        .groupBy("site_id")
        .agg(
            F.max(F.struct("issued_at", tomorrow_precip))["amount"].alias(
                "tomorrow_precip_mm"
            )
        )
    )
    board = sites.select("site_id", "name")
    for summary in (latest_sample, recent_rain, forecast):
        board = board.join(summary, "site_id", "left")
    return board
