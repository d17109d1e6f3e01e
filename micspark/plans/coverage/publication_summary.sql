SELECT *
FROM (
    SELECT
        pmid, count(*) AS records, count(DISTINCT genome_id) AS isolates,
        count(DISTINCT organism) AS organisms, count(DISTINCT antibiotic) AS antibiotics
    FROM lab_citations GROUP BY pmid
)
JOIN (
    SELECT pmid, count(DISTINCT isolation_country) AS countries
    FROM lab_citations LEFT JOIN genomes USING (genome_id) GROUP BY pmid
) USING (pmid)
