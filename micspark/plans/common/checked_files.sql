-- The snapshot files, with their objects if they are one complete JSON array of objects.
SELECT
    file_path, landed_at, regexp_extract(file_path, '^(.*)/', 1) AS folder,
    CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN items END AS objects
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, TRY_CAST(file_text AS JSON) AS document FROM raw_files)
    WHERE string_split(file_path, '/')[-1] GLOB '*_amr_*.json'
)
