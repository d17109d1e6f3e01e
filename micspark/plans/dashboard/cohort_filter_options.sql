SELECT DISTINCT
    organism,
    (SELECT min(year_inserted) FROM default_cohort) AS year_min,
    (SELECT max(year_inserted) FROM default_cohort) AS year_max
FROM lab
