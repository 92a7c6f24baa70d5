-- uses: corrected_readings
SELECT site_id, prefix, time_bucket(INTERVAL 6 HOURS, instant) AS bucket_start, count(*) AS readings,
       arg_min(value, instant) AS first_value, arg_max(value, instant) AS last_value,
       min(value) AS min_value, first(instant ORDER BY value, instant) AS min_at,
       max(value) AS max_value, first(instant ORDER BY value DESC, instant) AS max_at
FROM corrected_readings GROUP BY ALL
