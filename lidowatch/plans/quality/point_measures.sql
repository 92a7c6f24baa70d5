-- One row per sample, sampling point and measure that has a value.
WITH cells AS (
    UNPIVOT (SELECT site_id, day, COLUMNS('^(focus|ref\d)_')::DECIMAL(30, 9) FROM water_samples)
    ON COLUMNS(* EXCLUDE (site_id, day)) INTO NAME field VALUE measured
)
SELECT site_id, day, split_part(field, '_', 1) AS point, field[len(point) + 2:] AS measure, measured FROM cells
