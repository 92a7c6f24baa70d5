-- uses: corrected_readings
WITH around AS (
    SELECT *, list(thousandths) OVER (
        PARTITION BY site_id, prefix ORDER BY instant ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS seven
    FROM corrected_readings
),
centred AS (SELECT *, list_sort(seven)[4] AS centre FROM around WHERE len(seven) = 7),
scaled AS (SELECT *, list_sort([abs(other - centre) FOR other IN seven])[4] AS deviation FROM centred)
SELECT reading_id, site_id, prefix, instant, value,
       centre::DOUBLE / 1000 AS local_median, deviation::DOUBLE / 1000 AS spread
FROM scaled WHERE abs(thousandths - centre) > greatest(100, 10 * deviation)
