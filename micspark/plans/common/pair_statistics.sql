-- The rounded MIC statistics of every organism and antibiotic.
SELECT
    organism, antibiotic, count(mic) AS n,
    round(min(mic) * 100) / 100 AS mic_min,
    round(median(mic) * 100) / 100 AS mic_median,
    round(max(mic) * 100) / 100 AS mic_max,
    round(avg(mic) * 100) / 100 AS mic_mean
FROM lab
GROUP BY ALL
