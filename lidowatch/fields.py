"""Key and measure column names shared across jobs."""

SITE_DAY_KEYS = ["site_id", "day"]
SERIES_KEYS = ["site_id", "prefix"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "day"]
RUN_KEYS = ["site_id", "issued_on"]

# Daily weather API variables, mapped to their stored column names.
WEATHER_FIELDS = {
    "precipitation_sum": "precip_mm",
    "precipitation_hours": "precip_hours",
    "rain_sum": "rain_mm",
    "snowfall_sum": "snow_cm",
    "showers_sum": "showers_mm",
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "temperature_2m_mean": "temp_mean_c",
    "windspeed_10m_max": "wind_max_kmh",
    "winddirection_10m_dominant": "wind_dir_deg",
    "uv_index_max": "uv_index_max",
    "sunshine_duration": "sunshine_hours",
    "cloudcover_mean": "cloud_pct",
}

# Hourly weather API variables.
HOURLY_FIELDS = ["precipitation"]

# Daily forecast API variables.
FORECAST_FIELDS = [
    "precipitation_sum",
    "precipitation_probability_max",
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "windspeed_10m_max",
    "winddirection_10m_dominant",
    "uv_index_max",
    "sunshine_duration",
    "cloudcover_mean",
    "weathercode",
]
FORECAST_DAYS = 7

# Supported gauge series, mapped to the daily statistics stored for each.
GAUGE_STATISTICS = {
    "discharge": ["mean", "max", "min"],
    "level": ["mean", "max"],
    "upstream_level": ["mean", "max"],
    "downstream_level": ["mean", "max"],
}
GAUGE_COLUMNS = [
    f"{prefix}_{name}" for prefix, names in GAUGE_STATISTICS.items() for name in names
]

STORED_MEASURES = [*WEATHER_FIELDS.values(), "precip_peak_mm_h", *GAUGE_COLUMNS]

# Water sample schema, in file column order. "focus" is the bathing location and "refN" are reference points.
SAMPLE_TYPES = {
    "day": "date",
    "focus_temp_c": "double",
    "focus_ecoli": "bigint",
    "focus_enterococci": "bigint",
    "cyano_observed": "int",
    "microcystins_ug_l": "double",
    "ref1_temp_c": "double",
    "ref1_ecoli": "bigint",
    "ref1_enterococci": "bigint",
    "ref2_temp_c": "double",
    "ref2_ecoli": "bigint",
    "ref2_enterococci": "bigint",
    "ref3_temp_c": "double",
    "ref3_ecoli": "bigint",
    "ref3_enterococci": "bigint",
    "notes": "string",
}
SAMPLE_FIELDS = list(SAMPLE_TYPES)
SAMPLE_VALUES = SAMPLE_FIELDS[1:]
REFERENCE_POINTS = ["ref1", "ref2", "ref3"]
INDICATOR_BACTERIA = ["ecoli", "enterococci"]
