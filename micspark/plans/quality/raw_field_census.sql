SELECT
    field,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS records,
    count(DISTINCT file_path) AS files,
    field IN (
        'id', 'genome_id', 'genome_name', 'taxon_id', 'antibiotic', 'measurement', 'measurement_sign',
        'measurement_value', 'measurement_unit', 'laboratory_typing_method', 'evidence', 'pmid', 'date_inserted'
    ) AS loaded
FROM (
    SELECT *, json_type(record, '/' || field) AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM file_objects)
)
GROUP BY ALL
