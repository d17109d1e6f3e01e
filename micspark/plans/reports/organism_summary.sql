SELECT
    organism,
    count(*) AS total_records,
    count(DISTINCT antibiotic) AS antibiotics_tested,
    count(DISTINCT genome_id) AS unique_isolates
FROM lab
GROUP BY ALL
ORDER BY total_records DESC, organism
