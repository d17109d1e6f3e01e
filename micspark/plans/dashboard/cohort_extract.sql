SELECT *
FROM normalize_records
WHERE organism IN ('Acinetobacter baumannii', 'Klebsiella pneumoniae') AND year_inserted BETWEEN 2015 AND 2022
