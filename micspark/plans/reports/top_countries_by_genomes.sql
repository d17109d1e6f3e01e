SELECT isolation_country, count(*) AS genomes
FROM tested_genomes
WHERE isolation_country IS NOT NULL
GROUP BY ALL
ORDER BY count(*) DESC, isolation_country
LIMIT 10
