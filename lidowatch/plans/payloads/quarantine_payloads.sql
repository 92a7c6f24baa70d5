-- uses: judged_payloads
SELECT payload_id, site_id, kind, issued_on, status FROM judged_payloads
