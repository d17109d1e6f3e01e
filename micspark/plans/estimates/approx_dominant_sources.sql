SELECT kind, source, count(*) AS records_estimate
FROM (
    SELECT 'genome' AS kind, genome_id AS source FROM lab WHERE genome_id IS NOT NULL
    UNION ALL
    SELECT 'publication', CAST(pmid AS VARCHAR) FROM lab_citations
)
GROUP BY kind, source
HAVING count(*) * 200 >= (SELECT count(*) FROM lab)
