SELECT
    organism, antibiotic, count(*) AS n,
    count(*) FILTER (measurement_unit = 'mg/L') AS n_mg_l,
    count(*) FILTER (measurement_unit = 'mm') AS n_mm,
    median(mic) AS median_all,
    avg(mic) AS mean_all,
    median(mic) FILTER (measurement_unit = 'mg/L') AS median_mg_l,
    avg(mic) FILTER (measurement_unit = 'mg/L') AS mean_mg_l
FROM lab
JOIN clinical_panel USING (organism, antibiotic)
WHERE isfinite(mic)
GROUP BY ALL
HAVING n >= 10
