WITH facts AS (
    SELECT
        row_number() OVER () AS fact_no, coalesce(organism, 'Unknown') AS organism,
        record ->> 'antibiotic' AS antibiotic, record ->> 'genome_id' AS genome_id
    FROM (SELECT unnest(items) AS record FROM saved_downloads JOIN page_trail USING (folder, run_id, taxon_id))
    LEFT JOIN pathogens ON taxon_id = TRY_CAST(CAST(json_extract(record, 'taxon_id') AS VARCHAR) AS DOUBLE)
    WHERE (record ->> 'evidence') = 'Laboratory Method'
)
SELECT
    organism,
    count(DISTINCT fact_no) AS total_records,
    count(DISTINCT antibiotic) AS antibiotics_tested,
    count(DISTINCT genome_id) AS unique_isolates,
    count(isolation_country) AS with_country
FROM facts
LEFT JOIN genomes USING (genome_id)
GROUP BY organism
