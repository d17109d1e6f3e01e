-- Levels, and whether each is three or more dilutions above its pair's lower quartile.
SELECT l.*, level >= quartile + 3 AS elevated
FROM isolate_levels l
JOIN (
    SELECT organism, antibiotic, list(level ORDER BY level)[(count(*) + 3) // 4] AS quartile
    FROM isolate_levels GROUP BY ALL
) USING (organism, antibiotic)
