WITH logs AS (
    SELECT site_id, CASE WHEN focus_ecoli >= 0 THEN log10(greatest(focus_ecoli, 1)) END AS ecoli,
           CASE WHEN focus_enterococci >= 0 THEN log10(greatest(focus_enterococci, 1)) END AS enterococci
    FROM water_samples WHERE day BETWEEN DATE '2023-01-01' AND DATE '2026-10-31'
)
SELECT site_id, count(ecoli) AS ecoli_samples,
       pow(10, avg(ecoli) + 1.282 * stddev(ecoli)) AS ecoli_p90,
       pow(10, avg(ecoli) + 1.65 * stddev(ecoli)) AS ecoli_p95,
       count(enterococci) AS enterococci_samples,
       pow(10, avg(enterococci) + 1.282 * stddev(enterococci)) AS enterococci_p90,
       pow(10, avg(enterococci) + 1.65 * stddev(enterococci)) AS enterococci_p95,
       CASE WHEN ecoli_samples < 16 OR enterococci_samples < 16 THEN 'unclassified'
            WHEN round(ecoli_p95, 6) <= 500 AND round(enterococci_p95, 6) <= 200 THEN 'excellent'
            WHEN round(ecoli_p95, 6) <= 1000 AND round(enterococci_p95, 6) <= 400 THEN 'good'
            WHEN round(ecoli_p90, 6) <= 900 AND round(enterococci_p90, 6) <= 330 THEN 'sufficient'
            ELSE 'poor' END AS quality
FROM logs GROUP BY site_id
