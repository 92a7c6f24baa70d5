SELECT site_id, ts_local::DATE AS day, max(precipitation) AS precip_peak_mm_h,
       first(ts_local ORDER BY precipitation DESC, ts_local) FILTER (precipitation IS NOT NULL) AS peak_at,
       count(DISTINCT ts_local) FILTER (precipitation IS NOT NULL)::INTEGER AS hours_reported
FROM weather_hourly WHERE ts_local IS NOT NULL GROUP BY ALL
