WITH RECURSIVE uses AS (SELECT DISTINCT site_id, station FROM series_config SEMI JOIN sites USING (site_id)),
reach AS (
    SELECT site_id, site_id AS reached FROM sites
    UNION
    SELECT reach.site_id, theirs.site_id
    FROM reach JOIN uses AS mine ON mine.site_id = reached JOIN uses AS theirs ON theirs.station = mine.station
)
SELECT reach.site_id, min(reached) AS group_id, count(DISTINCT reached) AS group_sites,
       count(DISTINCT station) AS group_stations
FROM reach LEFT JOIN uses ON uses.site_id = reached
GROUP BY reach.site_id
