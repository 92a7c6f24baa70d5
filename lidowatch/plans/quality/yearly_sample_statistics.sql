-- uses: point_measures
SELECT site_id, year(day)::INTEGER AS sample_year, point, measure AS germ, count(*) AS samples,
       quantile_cont(measured::DOUBLE, 0.5) AS p50, quantile_cont(measured::DOUBLE, 0.9) AS p90,
       quantile_cont(measured::DOUBLE, 0.95) AS p95, max(measured)::BIGINT AS max_count
FROM point_measures WHERE measure <> 'temp_c' AND measured >= 0 GROUP BY ALL
