WITH files AS (
    SELECT
        file_path AS source_file, objects IS NOT NULL AS valid, len(objects) AS raw_records,
        len(list_filter(objects, lambda record: (record ->> 'evidence') = 'Laboratory Method')) AS lab_records
    FROM checked_files
)
SELECT * FROM files
UNION ALL
SELECT
    'TOTAL', coalesce(bool_and(valid), true),
    CAST(coalesce(sum(raw_records), 0) AS BIGINT), CAST(coalesce(sum(lab_records), 0) AS BIGINT)
FROM files
