SELECT isolation_country, organism, count(*) AS records, round(median(mic) * 100) / 100 AS median_mic
FROM default_cohort
JOIN genomes USING (genome_id)
JOIN region_countries ON country = isolation_country AND region_name = 'Africa'
GROUP BY ALL
