-- Every row of the gauge feed with its local day, its instant and its value.
SELECT *, ts_local::DATE AS day, ts_local - to_minutes(utc_offset_min) AS instant,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND abs(TRY_CAST(value_text AS DOUBLE)) < 1e12 THEN value_text::DOUBLE END AS value,
       value::DECIMAL(24, 9) * 1000 AS thousandths
FROM gauge_readings
