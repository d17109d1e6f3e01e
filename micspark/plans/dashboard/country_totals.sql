SELECT isolation_country, CAST(sum(records) AS BIGINT) AS total_records FROM country_organism_counts GROUP BY ALL
