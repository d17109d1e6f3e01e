SELECT
    organism,
    count(DISTINCT fact_no) AS fact_rows,
    count(DISTINCT f.genome_id) AS isolates,
    count(DISTINCT g.genome_id) AS isolates_with_metadata,
    count(*) AS view_rows,
    count(isolation_country) AS with_country
FROM (SELECT *, row_number() OVER () AS fact_no FROM load_raw_files) f
LEFT JOIN genomes g ON f.genome_id = g.genome_id
GROUP BY organism
