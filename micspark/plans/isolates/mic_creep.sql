SELECT
    organism, antibiotic, count(*) AS isolates, min(year) AS first_year, max(year) AS last_year,
    pow(2, avg(level)) AS geometric_mean_mic, pow(2, regr_slope(level, year)) AS yearly_fold
FROM (
    SELECT organism, genome_id, antibiotic, max(level) AS level, min(year_inserted) AS year
    FROM lab_concentrations WHERE year_inserted BETWEEN 2010 AND 2026 GROUP BY ALL
)
GROUP BY ALL
HAVING isolates >= 10 AND count(DISTINCT year) >= 3
