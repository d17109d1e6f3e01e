SELECT isolation_country, organism, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM default_cohort
JOIN genomes USING (genome_id)
WHERE isolation_country IS NOT NULL
GROUP BY ALL
