WITH RECURSIVE subsets AS (
    SELECT organism, genome_id, [antibiotic] AS drugs FROM flagged_levels WHERE elevated
    UNION ALL
    SELECT organism, genome_id, list_append(drugs, antibiotic) AS longer
    FROM subsets
    JOIN flagged_levels USING (organism, genome_id)
    WHERE elevated AND antibiotic > drugs[-1]
    QUALIFY count(*) OVER (PARTITION BY organism, longer) >= 5
)
SELECT
    organism, array_to_string(drugs, ';') AS antibiotics, CAST(len(drugs) AS INTEGER) AS set_size,
    count(*) AS isolates, count(*) / population AS support
FROM subsets
JOIN (SELECT organism, count(DISTINCT genome_id) AS population FROM isolate_levels GROUP BY ALL) USING (organism)
WHERE len(drugs) >= 2
GROUP BY organism, drugs, population
HAVING isolates * 20 >= population
