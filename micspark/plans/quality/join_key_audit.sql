SELECT
    organism,
    CASE WHEN genome_id IS NULL THEN 'no_key' WHEN matches IS NULL THEN 'unmatched' WHEN matches = 1 THEN 'single'
         WHEN countries > 1 THEN 'conflicting' ELSE 'repeated' END AS match_status,
    count(*) AS fact_rows,
    count(DISTINCT genome_id) AS isolates,
    CAST(sum(coalesce(matches, 1)) AS BIGINT) AS view_rows
FROM lab
LEFT JOIN (
    SELECT genome_id, count(*) AS matches, count(DISTINCT [isolation_country]) AS countries FROM genomes GROUP BY ALL
) USING (genome_id)
GROUP BY ALL
