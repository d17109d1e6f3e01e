SELECT
    isolation_country,
    count(*) AS isolates,
    count(*) FILTER (years < 0) AS negative_lags,
    median(years) FILTER (years >= 0) AS median_lag,
    max(years) FILTER (years >= 0) AS max_lag
FROM (
    SELECT isolation_country, min(year_inserted - TRY_CAST(left(collection_date, 4) AS INTEGER)) AS years
    FROM default_cohort JOIN latest_country USING (genome_id)
    WHERE regexp_matches(collection_date, '^\d{4}')
    GROUP BY genome_id, isolation_country
)
GROUP BY ALL
