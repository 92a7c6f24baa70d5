-- The latest fetch of each site and day under the stored names.
-- uses: project_rename
SELECT * EXCLUDE (fetched_at) FROM project_rename
QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY fetched_at DESC) = 1
