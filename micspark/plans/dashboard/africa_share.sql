SELECT *, CAST(printf('%.1f', 100 * region_records / greatest((SELECT count(*) FROM default_cohort), 1)) AS DOUBLE)
    AS pct_of_global
FROM (
    SELECT
        CAST(coalesce(sum(records), 0) AS BIGINT) AS region_records,
        count(DISTINCT isolation_country) AS region_countries
    FROM africa_spotlight
)
