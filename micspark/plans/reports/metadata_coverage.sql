SELECT
    count(*) AS genomes,
    count(isolation_country) AS with_country,
    count(DISTINCT isolation_country) AS unique_countries
FROM tested_genomes
