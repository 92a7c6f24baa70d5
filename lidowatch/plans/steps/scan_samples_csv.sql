-- uses: import_sample_files
SELECT * FROM import_sample_files WHERE day IS NOT NULL
