SELECT
    organism, antibiotic, year_inserted, count(*) AS n,
    list(mic ORDER BY mic)[(count(*) + 3) // 4] AS p25,
    list(mic ORDER BY mic)[(count(*) + 1) // 2] AS p50,
    list(mic ORDER BY mic)[(9 * count(*) + 9) // 10] AS p90
FROM default_cohort
WHERE isfinite(mic) AND antibiotic IS NOT NULL
GROUP BY organism, antibiotic, ROLLUP (year_inserted)
HAVING n >= 10
