SELECT
    cohort_id,
    len(organisms) = 0 AS refused,
    CASE WHEN NOT refused THEN count(organism) END AS total_records,
    CASE WHEN NOT refused THEN count(DISTINCT genome_id) END AS unique_isolates,
    CASE WHEN NOT refused THEN count(DISTINCT antibiotic) END AS antibiotics_tracked,
    CASE WHEN NOT refused THEN count(DISTINCT year_inserted) END AS years_covered
FROM cohorts
LEFT JOIN saved_cohort_rows USING (cohort_id)
GROUP BY cohort_id, refused
