SELECT isolation_country, organism, count(*) AS records
FROM default_cohort
JOIN genomes USING (genome_id)
WHERE isolation_country IS NOT NULL
GROUP BY ALL
