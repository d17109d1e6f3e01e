-- The objects in the successful lookups, as nine text columns.
SELECT
    answer ->> 'genome_id' AS genome_id,
    answer ->> 'isolation_country' AS isolation_country,
    answer ->> 'host_name' AS host_name,
    answer ->> 'host_group' AS host_group,
    answer ->> 'host_common_name' AS host_common_name,
    answer ->> 'collection_date' AS collection_date,
    answer ->> 'genome_quality' AS genome_quality,
    answer ->> 'genome_status' AS genome_status,
    answer ->> 'sequencing_status' AS sequencing_status,
    requested_at
FROM (
    SELECT requested_at, unnest(json_extract(document, '$[*]') || json_extract(document, '$.data[*]')) AS answer
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM lookup_responses WHERE http_status = 200)
)
WHERE json_type(answer) = 'OBJECT'
