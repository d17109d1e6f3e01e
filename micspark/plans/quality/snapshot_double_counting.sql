SELECT
    organism,
    count(*) AS loaded_rows,
    count(*) - count(id) AS rows_without_id,
    count(DISTINCT id) AS distinct_records,
    count(id) - count(DISTINCT id) AS surplus_rows,
    count(DISTINCT id) FILTER (fetches > 1) AS refetched_records,
    count(DISTINCT id) FILTER (texts > 1) AS revised_records
FROM (
    SELECT
        organism, id,
        count(DISTINCT fetched_at) OVER same_record AS fetches,
        count(DISTINCT [measurement_value]) OVER same_record AS texts
    FROM lab
    WINDOW same_record AS (PARTITION BY organism, id)
)
GROUP BY organism
