SELECT
    CAST(grouping(organism, year_inserted, isolation_country) AS INTEGER) AS rolled_up,
    organism, year_inserted, isolation_country,
    count(*) AS records, count(DISTINCT genome_id) AS isolates, count(DISTINCT antibiotic) AS antibiotics
FROM lab
LEFT JOIN latest_country USING (genome_id)
GROUP BY CUBE (organism, year_inserted, isolation_country)
HAVING records > 0
