-- uses: point_measures
SELECT site_id, other.point, measure, count(*) AS pairs,
       count(*) FILTER (focus.measured > other.measured) AS focus_higher,
       count(*) FILTER (focus.measured < other.measured) AS focus_lower,
       median(focus.measured - other.measured)::DOUBLE AS median_difference
FROM point_measures AS focus JOIN point_measures AS other USING (site_id, day, measure)
WHERE focus.point = 'focus' AND other.point <> 'focus'
GROUP BY ALL
