SELECT organism, antibiotic, n AS times_tested, n AS has_mic_value, mic_mean AS mean_mic, mic_median AS median_mic
FROM pair_statistics
WHERE n >= 50
ORDER BY n DESC, organism, antibiotic NULLS LAST
LIMIT 15
