SELECT organism, antibiotic, round(median(mic) * 100) / 100 AS median_mic, count(mic) AS n
FROM default_cohort
JOIN heatmap_panel USING (organism, antibiotic)
GROUP BY ALL
HAVING n >= 10
