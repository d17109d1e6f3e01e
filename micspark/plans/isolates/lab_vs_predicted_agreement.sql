SELECT
    organism, antibiotic, count(*) AS isolates,
    count(*) FILTER (abs(predicted - level) <= 1) AS within_one,
    count(*) FILTER (predicted - level >= 2) AS predicted_higher,
    count(*) FILTER (predicted - level <= -2) AS predicted_lower,
    avg(predicted - level) AS mean_difference
FROM isolate_levels
JOIN (
    SELECT organism, genome_id, antibiotic, max(level) AS predicted
    FROM concentrations WHERE evidence = 'Computational Method' GROUP BY ALL
) USING (organism, genome_id, antibiotic)
GROUP BY ALL
