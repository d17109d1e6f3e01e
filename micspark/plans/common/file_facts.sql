-- The cleaned laboratory records of the well-formed snapshot files.
SELECT
    record ->> 'id' AS record_id,
    record ->> 'genome_id' AS genome_id,
    record ->> 'genome_name' AS genome_name,
    CASE WHEN taxon_number IS NOT NULL THEN CAST(trunc(taxon_number) AS BIGINT)
         WHEN regexp_full_match(record ->> 'taxon_id', '\s*[+-]?\d+\s*') THEN CAST(record ->> 'taxon_id' AS BIGINT)
    END AS taxon_id,
    record ->> 'antibiotic' AS antibiotic,
    record ->> 'measurement' AS measurement,
    record ->> 'measurement_sign' AS measurement_sign,
    nullif(TRY_CAST(record ->> 'measurement_value' AS DOUBLE), 'NaN') AS measurement_value,
    record ->> 'measurement_unit' AS measurement_unit,
    record ->> 'laboratory_typing_method' AS laboratory_typing_method,
    record ->> 'evidence' AS evidence,
    CASE WHEN json_type(record, 'pmid') = 'ARRAY' THEN coalesce(array_to_string(
            list_transform(json_extract_string(record, '$.pmid[*]'), lambda id: coalesce(id, 'None')), ';'), '')
         WHEN CAST(json_extract(record, 'pmid') AS VARCHAR) NOT IN ('0', '""') THEN record ->> 'pmid'
    END AS pmid,
    record ->> 'date_inserted' AS date_inserted,
    coalesce(p.organism, 'Unknown') AS organism,
    CASE WHEN regexp_full_match(left(record ->> 'date_inserted', 4), '\s*[+-]?\d+\s*')
        THEN CAST(left(record ->> 'date_inserted', 4) AS INTEGER) END AS year_inserted,
    file_path AS source_file,
    accepted
FROM (
    SELECT *, TRY_CAST(CAST(json_extract(record, 'taxon_id') AS VARCHAR) AS DOUBLE) AS taxon_number FROM file_objects
)
LEFT JOIN pathogens p ON p.taxon_id = taxon_number
WHERE (record ->> 'evidence') = 'Laboratory Method'
