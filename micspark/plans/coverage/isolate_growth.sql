WITH counted AS (SELECT * FROM lab WHERE year_inserted BETWEEN 2010 AND 2026),
years AS (
    SELECT organism, CAST(unnest(generate_series(min(year_inserted), max(year_inserted))) AS INTEGER) AS year_inserted
    FROM counted GROUP BY organism
),
totals AS (
    SELECT
        y.organism, y.year_inserted,
        count(*) FILTER (c.year_inserted = y.year_inserted) AS records,
        count(DISTINCT genome_id) AS cumulative_isolates
    FROM years y
    JOIN counted c ON c.organism = y.organism AND c.year_inserted <= y.year_inserted
    GROUP BY ALL
)
SELECT
    organism, year_inserted, records,
    records - lag(records) OVER by_year AS records_change,
    cumulative_isolates - lag(cumulative_isolates, 1, 0) OVER by_year AS new_isolates,
    cumulative_isolates
FROM totals
WINDOW by_year AS (PARTITION BY organism ORDER BY year_inserted)
