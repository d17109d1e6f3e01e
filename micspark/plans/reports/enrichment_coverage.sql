SELECT
    count(*) AS total_rows,
    count(isolation_country) AS with_country,
    CAST(printf('%.1f', 100 * with_country / greatest(total_rows, 1)) AS DOUBLE) AS pct_with_country
FROM enrich_genome_metadata
