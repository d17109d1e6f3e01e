SELECT
    'archive' AS source, id, genome_id, antibiotic, measurement, measurement_unit, evidence, date_inserted,
    testing_standard, NULL AS computational_method, fetched_at
FROM ast_records
UNION ALL
SELECT
    source, record ->> 'id', record ->> 'genome_id', record ->> 'antibiotic', record ->> 'measurement',
    record ->> 'measurement_unit', record ->> 'evidence', record ->> 'date_inserted',
    record ->> 'testing_standard', record ->> 'computational_method', NULL
FROM (
    SELECT 'file' AS source, record FROM file_objects
    UNION ALL
    SELECT 'page', unnest(items) FROM page_trail
)
