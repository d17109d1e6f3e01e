WITH downloads AS (
    SELECT
        folder, run_id, taxon_id, organism AS name,
        CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS records,
        max(coalesce(cursor_mark, '*')) FILTER (items IS NULL) AS resume_cursor
    FROM (SELECT DISTINCT folder, run_id, unnest((SELECT list(taxon_id) FROM pathogens)) AS taxon_id FROM api_pages)
    JOIN pathogens USING (taxon_id)
    LEFT JOIN page_trail USING (folder, run_id, taxon_id)
    GROUP BY ALL
)
SELECT * FROM downloads
UNION ALL
SELECT folder, run_id, NULL, 'TOTAL', CAST(sum(records) AS BIGINT), NULL FROM downloads GROUP BY folder, run_id
