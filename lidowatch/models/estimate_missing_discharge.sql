-- uses: fit_rating_curves
SELECT site_id, day, level_mean,
       CASE WHEN level_mean > 0 THEN exp(log_scale) * pow(level_mean, exponent) END AS estimate, rmse_log
FROM site_history LEFT JOIN fit_rating_curves USING (site_id)
WHERE discharge_mean IS NULL AND level_mean IS NOT NULL
