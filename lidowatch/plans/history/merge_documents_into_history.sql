-- uses: import_published_history
SELECT *, 'table' AS origin FROM site_history
UNION ALL
SELECT *, 'document' FROM import_published_history ANTI JOIN site_history USING (site_id, day)
