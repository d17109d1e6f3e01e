-- Each laboratory record, once for every saved cohort that it belongs to.
SELECT cohort_id, lab.*
FROM cohorts
JOIN lab ON list_contains(organisms, organism) AND year_inserted BETWEEN year_from AND year_to
