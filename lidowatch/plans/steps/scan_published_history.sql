-- uses: published_entries
SELECT site_id, pos, day, entry.precip_mm, entry.precip_hours, entry.rain_mm, entry.snow_cm, entry.showers_mm,
       entry.temp_max_c, entry.temp_min_c, entry.temp_mean_c, entry.wind_max_kmh, entry.wind_dir_deg,
       entry.uv_index_max, entry.sunshine_hours, entry.cloud_pct, entry.precip_peak_mm_h,
       entry.discharge_mean, entry.discharge_max, entry.discharge_min, entry.level_mean, entry.level_max,
       entry.upstream_level_mean, entry.upstream_level_max,
       entry.downstream_level_mean, entry.downstream_level_max
FROM published_entries
