-- uses: import_published_history
SELECT * FROM import_published_history
