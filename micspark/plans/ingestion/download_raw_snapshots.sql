SELECT
    snapshot, run_id,
    CASE WHEN bool_or(items IS NULL) THEN 'failed' ELSE 'complete' END AS status,
    count(*) FILTER (len(items) > 0) AS pages,
    CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS records
FROM saved_downloads
JOIN page_trail USING (folder, run_id, taxon_id)
GROUP BY ALL
