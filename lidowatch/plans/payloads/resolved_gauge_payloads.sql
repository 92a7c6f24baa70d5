-- Per run and series, the last sound gauge payload for the id that the run's catalog gave.
-- uses: judged_payloads, first_catalog_match
SELECT site_id, issued_on, prefix, max(payload_id) AS payload_id
FROM judged_payloads JOIN first_catalog_match USING (site_id, issued_on, prefix, series_id)
WHERE kind = 'gauge' AND status = 'sound'
GROUP BY ALL
