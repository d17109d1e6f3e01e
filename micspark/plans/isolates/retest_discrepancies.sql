SELECT *, lag(date_inserted) OVER series AS previous_date, lag(level) OVER series AS previous_level
FROM (
    SELECT genome_id, antibiotic, date_inserted, max(level) AS level
    FROM lab_concentrations
    WHERE strftime(try_strptime(date_inserted, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%dT%H:%M:%S.%gZ') = date_inserted
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY genome_id, antibiotic ORDER BY date_inserted)
QUALIFY abs(level - previous_level) >= 2
