WITH placed AS (
    SELECT organism, antibiotic, genome_id, level, region_name = 'Africa' AS african
    FROM isolate_levels
    JOIN clinical_panel USING (organism, antibiotic)
    JOIN latest_country USING (genome_id)
    JOIN region_countries ON country = isolation_country
)
SELECT
    organism, antibiotic,
    count(DISTINCT a.genome_id) AS africa_isolates, count(DISTINCT r.genome_id) AS rest_isolates,
    pow(2, avg(a.level)) AS africa_geometric_mean, pow(2, avg(r.level)) AS rest_geometric_mean,
    avg((sign(a.level - r.level) + 1) / 2) AS prob_higher
FROM placed a
JOIN placed r USING (organism, antibiotic)
WHERE a.african AND NOT r.african
GROUP BY ALL
