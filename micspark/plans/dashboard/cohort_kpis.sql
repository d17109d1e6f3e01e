SELECT
    count(*) AS total_records,
    count(DISTINCT genome_id) AS unique_isolates,
    count(DISTINCT antibiotic) AS antibiotics_tracked,
    count(DISTINCT year_inserted) AS years_covered
FROM default_cohort
