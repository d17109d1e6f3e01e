SELECT *
FROM enrich_genome_metadata
WHERE year_inserted BETWEEN 2000 AND 2026
    AND isolation_country IN (SELECT country FROM region_countries WHERE region_name = 'Africa')
