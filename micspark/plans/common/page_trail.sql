-- The cursors that each download asked for, in order, with their answers' items.
WITH RECURSIVE asked AS (
    SELECT DISTINCT folder, run_id, taxon_id, '*' AS cursor_mark, ['*'] AS visited FROM api_pages
    UNION ALL
    SELECT folder, run_id, taxon_id, next_cursor_mark, list_append(visited, next_cursor_mark)
    FROM asked
    JOIN page_answers USING (folder, run_id, taxon_id, cursor_mark)
    WHERE len(items) > 0 AND NOT list_contains(visited, next_cursor_mark)
)
SELECT folder, run_id, taxon_id, cursor_mark, CAST(len(visited) AS INTEGER) AS page_no, items
FROM asked
LEFT JOIN page_answers USING (folder, run_id, taxon_id, cursor_mark)
