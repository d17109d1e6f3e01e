SELECT
    strftime(day, '%Y-%m') AS month_inserted, organism, count(*) AS records,
    count(*) FILTER (CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) - day > 30) AS late_records
FROM (
    SELECT *, TRY_CAST(regexp_extract(date_inserted, '^\d{4}-\d\d-\d\d') AS DATE) AS day FROM lab
)
GROUP BY ALL
