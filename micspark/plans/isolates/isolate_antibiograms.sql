SELECT
    organism, genome_id, count(*) AS drugs, count(*) FILTER (elevated) AS elevated_drugs,
    string_agg(antibiotic || '=' || level, ';' ORDER BY antibiotic) AS profile
FROM flagged_levels
GROUP BY ALL
