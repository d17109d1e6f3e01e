-- The download that each snapshot name ends up holding.
SELECT folder || '/' || short_name || '_amr_' || day AS snapshot, folder, run_id, taxon_id
FROM (
    SELECT folder, run_id, taxon_id, strftime(make_timestamp(epoch_us(max(requested_at))), '%Y%m%d') AS day
    FROM api_pages GROUP BY ALL
)
JOIN pathogens USING (taxon_id)
QUALIFY run_id = max(run_id) OVER (PARTITION BY snapshot)
