-- The laboratory records that the dashboard shows by default.
SELECT * FROM lab WHERE year_inserted BETWEEN 2000 AND 2026
