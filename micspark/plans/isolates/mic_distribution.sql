SELECT
    organism, antibiotic, level,
    count(DISTINCT genome_id) AS isolates,
    count(DISTINCT genome_id) FILTER (measurement_sign IN ('<', '<=', '>', '>=')) AS censored,
    isolates / sum(isolates) OVER (PARTITION BY organism, antibiotic) AS share,
    sum(isolates) OVER (PARTITION BY organism, antibiotic ORDER BY level)
        / sum(isolates) OVER (PARTITION BY organism, antibiotic) AS cumulative_share
FROM (SELECT * FROM lab_concentrations QUALIFY mic = max(mic) OVER (PARTITION BY organism, genome_id, antibiotic))
GROUP BY organism, antibiotic, level
