SELECT * FROM cohort_trend WHERE year_inserted >= 2010 ORDER BY year_inserted, records DESC, organism
