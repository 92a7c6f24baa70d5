-- uses: good_runs, judged_documents, rejected_sample_files
-- uses: import_published_history, import_sample_files, load_weather_runs
WITH fetched AS (
    SELECT DISTINCT site_id, day FROM load_weather_runs JOIN good_runs USING (site_id, issued_on)
    EXCEPT
    SELECT site_id, day FROM import_published_history
),
counted AS (
    SELECT site_id,
           CASE WHEN site_id IN (SELECT site_id FROM judged_documents WHERE NOT accepted) THEN 'bad_document'
                WHEN site_id IN (FROM rejected_sample_files) THEN 'bad_samples'
                WHEN site_id NOT IN (SELECT site_id FROM good_runs) THEN 'no_good_run'
                ELSE 'published' END AS status,
           (SELECT count(*) FROM good_runs WHERE site_id = sites.site_id) AS good_runs,
           (SELECT count(*) FROM import_published_history WHERE site_id = sites.site_id) AS stored_days,
           (SELECT count(*) FROM import_sample_files WHERE site_id = sites.site_id) AS samples,
           (SELECT count(*) FROM fetched WHERE site_id = sites.site_id) AS fetched_days
    FROM sites
)
SELECT * EXCLUDE (fetched_days), if(status = 'published', fetched_days, 0) AS new_days,
       if(status = 'published', stored_days + fetched_days, 0) AS published_days
FROM counted
