SELECT
    organism, a.antibiotic AS antibiotic_a, b.antibiotic AS antibiotic_b, count(*) AS isolates,
    CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
        THEN corr(a.level, b.level) END AS correlation
FROM isolate_levels a
JOIN isolate_levels b USING (organism, genome_id)
WHERE a.antibiotic < b.antibiotic
GROUP BY ALL
HAVING isolates >= 10
