-- Archived records of any evidence, with organism, numeric value and insertion year.
SELECT
    r.*,
    coalesce(p.organism, 'Unknown') AS organism,
    CASE WHEN regexp_full_match(lower(measurement_value), '\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*')
        THEN CAST(regexp_replace(measurement_value, '\s', '', 'g') AS DOUBLE) END AS mic,
    CASE WHEN regexp_full_match(left(date_inserted, 4), '\s*[+-]?\d+\s*')
        THEN CAST(left(date_inserted, 4) AS INTEGER) END AS year_inserted
FROM ast_records r
LEFT JOIN pathogens p USING (taxon_id)
