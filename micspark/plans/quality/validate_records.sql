SELECT
    id AS record_id, genome_id, taxon_id, antibiotic, measurement_value, date_inserted, fetched_at,
    concat_ws(',',
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN genome_id IS NULL THEN 'no_genome' END,
        CASE WHEN antibiotic IS NULL THEN 'no_antibiotic' END,
        CASE WHEN organism = 'Unknown' THEN 'unknown_taxon' END,
        CASE WHEN measurement_value IS NOT NULL AND mic IS NULL THEN 'unreadable_value' END,
        CASE WHEN mic <= 0 OR isinf(mic) THEN 'impossible_value' END,
        CASE WHEN year_inserted IS NULL THEN 'no_year' END,
        CASE WHEN year_inserted NOT BETWEEN 2000 AND 2026 THEN 'year_out_of_range' END) AS reasons
FROM lab
WHERE reasons <> ''
