SELECT
    country, taxon_id, region_name, organism,
    count(genome_id) AS records, count(DISTINCT genome_id) AS isolates, max(year_inserted) AS last_year
FROM (SELECT *, unnest((SELECT list(taxon_id) FROM pathogens)) AS taxon_id FROM region_countries)
JOIN pathogens USING (taxon_id)
LEFT JOIN (
    SELECT isolation_country AS country, taxon_id, genome_id, year_inserted
    FROM default_cohort JOIN latest_country USING (genome_id)
) USING (country, taxon_id)
GROUP BY ALL
