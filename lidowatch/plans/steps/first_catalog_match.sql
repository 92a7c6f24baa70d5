-- uses: judged_payloads
SELECT site_id, issued_on, prefix, answer ->> '$[1][0]' AS series_id,
       greatest(json_array_length(answer)::INTEGER - 1, 0) AS candidates
FROM judged_payloads WHERE kind = 'catalog' AND status = 'sound'
QUALIFY row_number() OVER (PARTITION BY site_id, issued_on, prefix ORDER BY payload_id DESC) = 1
