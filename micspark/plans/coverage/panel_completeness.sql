SELECT
    organism, isolation_country,
    count(*) AS isolates,
    count(*) FILTER (tested = wanted) AS complete_isolates,
    count(*) FILTER (tested = 0) AS untested_isolates,
    avg(tested) AS mean_panel_drugs
FROM (
    SELECT
        organism, genome_id, count(DISTINCT p.antibiotic) AS wanted,
        count(DISTINCT p.antibiotic) FILTER (p.antibiotic = lab.antibiotic) AS tested
    FROM lab JOIN clinical_panel p USING (organism)
    WHERE genome_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN latest_country USING (genome_id)
GROUP BY ALL
