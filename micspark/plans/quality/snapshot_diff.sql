WITH comparisons AS (
    SELECT file_path AS new_file, lag(file_path) OVER (PARTITION BY file_path[:-19] ORDER BY file_path) AS old_file
    FROM checked_files
    WHERE objects IS NOT NULL AND regexp_matches(file_path, '_amr_\d{8}\.json$')
    QUALIFY old_file IS NOT NULL
),
contents AS (
    SELECT
        file_path, record ->> 'id' AS record_id,
        list_sort(list(DISTINCT json_extract_string(
            record, ['genome_id', 'antibiotic', 'measurement', 'measurement_unit', 'evidence']))) AS versions
    FROM file_objects
    WHERE json_type(record, 'id') = 'VARCHAR'
    GROUP BY ALL
)
SELECT
    new_file, record_id, old_file,
    CASE WHEN o.versions IS NULL THEN 'added' WHEN n.versions IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM comparisons JOIN contents ON file_path = new_file) n
FULL JOIN (SELECT * FROM comparisons JOIN contents ON file_path = old_file) o USING (new_file, old_file, record_id)
WHERE n.versions IS DISTINCT FROM o.versions
