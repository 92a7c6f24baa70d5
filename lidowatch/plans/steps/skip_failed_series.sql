-- uses: gauge_series_status
SELECT site_id, issued_on, prefix, status AS reason FROM gauge_series_status WHERE status <> 'loaded'
