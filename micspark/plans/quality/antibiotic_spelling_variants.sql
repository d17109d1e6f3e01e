SELECT
    antibiotic,
    translate(trim(antibiotic, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
    first(antibiotic) OVER (PARTITION BY folded ORDER BY records DESC, antibiotic) AS usual_spelling,
    records
FROM (SELECT antibiotic, count(*) AS records FROM lab WHERE antibiotic IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
