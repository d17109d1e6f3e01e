WITH results AS (
    SELECT organism, genome_id, antibiotic, laboratory_typing_method AS method, max(level) AS level
    FROM lab_concentrations GROUP BY ALL
)
SELECT
    a.method AS method_a, b.method AS method_b, count(*) AS comparisons,
    count(*) FILTER (abs(b.level - a.level) <= 1) AS within_one, avg(b.level - a.level) AS mean_difference
FROM results a
JOIN results b USING (organism, genome_id, antibiotic)
WHERE a.method < b.method
GROUP BY ALL
