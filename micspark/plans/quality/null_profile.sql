SELECT column_name, null_count, (SELECT count(*) FROM lab) AS row_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM normalize_records)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
