SELECT antibiotic, count(*) AS times_tested
FROM default_cohort
WHERE organism = (SELECT min(organism) FROM lab)
GROUP BY ALL
ORDER BY times_tested DESC, antibiotic NULLS LAST
LIMIT 15
