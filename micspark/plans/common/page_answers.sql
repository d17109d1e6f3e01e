-- The last answer to each cursor of each download. Its items are null if the request failed.
SELECT
    folder, run_id, taxon_id, cursor_mark, next_cursor_mark,
    json_extract(document, CASE json_type(document) WHEN 'ARRAY' THEN '$' ELSE '$.data' END) AS listed,
    CASE WHEN document IS NOT NULL THEN coalesce(json_extract(listed, '$[*]'), []) END AS items
FROM (SELECT *, CASE WHEN http_status = 200 THEN TRY_CAST(body AS JSON) END AS document FROM api_pages)
QUALIFY row_number() OVER (PARTITION BY folder, run_id, taxon_id, cursor_mark ORDER BY request_id DESC) = 1
