WITH sightings AS (
    SELECT *, (
        SELECT min(day) FROM water_samples WHERE site_id = seen.site_id AND day > seen.day AND cyano_observed = 0
    ) AS cleared_on
    FROM water_samples AS seen WHERE cyano_observed = 1
)
SELECT site_id, min(day) AS first_seen, max(day) AS last_seen, count(*)::INTEGER AS sightings,
       max(microcystins_ug_l) AS max_microcystins_ug_l, cleared_on
FROM sightings GROUP BY site_id, cleared_on
