-- uses: corrected_readings
WITH held AS (
    SELECT site_id, prefix, value, instant AS since, least(
        lead(instant, 1, instant) OVER (PARTITION BY site_id, prefix ORDER BY instant),
        instant + INTERVAL 3 HOURS) AS until
    FROM corrected_readings
),
days AS (SELECT *, unnest([since::DATE, since::DATE + 1]) AS utc_day FROM held),
pieces AS (
    SELECT *, epoch_us(least(until, utc_day + 1)) - epoch_us(greatest(since, utc_day)) AS micros FROM days
)
SELECT site_id, prefix, utc_day, sum(micros) / 1e6 AS covered_seconds,
       sum(value * micros) / sum(micros) AS weighted_mean
FROM pieces WHERE micros > 0 GROUP BY ALL
