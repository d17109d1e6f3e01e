SELECT id AS record_id, genome_id, antibiotic, mic AS measurement_value, fetched_at AS version_at
FROM (
    SELECT id, fetched_at, evidence, genome_id, antibiotic, mic FROM typed_records
    UNION ALL
    SELECT
        record ->> 'id', landed_at, record ->> 'evidence', record ->> 'genome_id', record ->> 'antibiotic',
        nullif(TRY_CAST(record ->> 'measurement_value' AS DOUBLE), 'NaN')
    FROM file_objects WHERE accepted
)
WHERE id IS NOT NULL
QUALIFY evidence = 'Laboratory Method' AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC, evidence DESC NULLS LAST, genome_id DESC NULLS LAST,
        antibiotic DESC NULLS LAST, mic DESC NULLS LAST)
