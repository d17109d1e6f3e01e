SELECT
    organism, antibiotic, host_group, count(*) AS isolates,
    pow(2, list(level ORDER BY level)[(count(*) + 1) // 2]) AS mic50,
    pow(2, list(level ORDER BY level)[(9 * count(*) + 9) // 10]) AS mic90
FROM isolate_levels
LEFT JOIN (
    SELECT genome_id, host_group
    FROM genomes
    QUALIFY row_number() OVER (PARTITION BY genome_id ORDER BY fetched_at DESC, host_group DESC NULLS LAST) = 1
) USING (genome_id)
GROUP BY ALL
HAVING isolates >= 10
