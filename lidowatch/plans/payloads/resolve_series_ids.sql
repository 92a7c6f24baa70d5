-- uses: first_catalog_match
SELECT site_id, prefix, station, parameter, issued_on AS resolved_on, series_id,
       coalesce(candidates, 0) AS candidates
FROM series_config LEFT JOIN first_catalog_match USING (site_id, prefix)
QUALIFY row_number() OVER (PARTITION BY site_id, prefix ORDER BY issued_on DESC) = 1
