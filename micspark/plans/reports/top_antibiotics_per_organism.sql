SELECT organism, antibiotic, count(*) AS times_tested
FROM lab
GROUP BY organism, antibiotic
QUALIFY row_number() OVER (PARTITION BY organism ORDER BY times_tested DESC, antibiotic NULLS LAST) <= 10
ORDER BY sum(times_tested) OVER (PARTITION BY organism) DESC, organism, times_tested DESC, antibiotic NULLS LAST
