SELECT coalesce(organism, 'TOTAL') AS name, count(fetched_at) AS records
FROM pathogens
LEFT JOIN ast_records USING (taxon_id)
GROUP BY ROLLUP (organism)
