SELECT isolation_country, count(isolation_country) AS n
FROM enrich_genome_metadata
GROUP BY ALL
HAVING n > 0
ORDER BY n DESC, isolation_country
LIMIT 15
