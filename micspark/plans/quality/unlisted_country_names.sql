-- DuckDB counts edits in bytes, so each character is first replaced by one byte: its place in the two names.
WITH unlisted AS (
    SELECT isolation_country, count(*) AS records, count(DISTINCT genome_id) AS isolates
    FROM lab
    JOIN genomes USING (genome_id)
    WHERE isolation_country IS NOT NULL AND isolation_country NOT IN (SELECT country FROM region_countries)
    GROUP BY ALL
),
spellings AS (
    SELECT
        isolation_country, country,
        regexp_extract_all(lower(trim(isolation_country, ' ')), '(?s).') AS ours,
        regexp_extract_all(lower(trim(country, ' ')), '(?s).') AS theirs
    FROM (SELECT isolation_country, unnest((SELECT list(country) FROM region_countries)) AS country FROM unlisted)
),
nearest AS (
    SELECT
        isolation_country, country AS suggestion,
        CAST(levenshtein(
            array_to_string([chr(list_position(ours || theirs, c)) FOR c IN ours] || [''], ''),
            array_to_string([chr(list_position(ours || theirs, c)) FOR c IN theirs] || [''], '')) AS INTEGER) AS edits
    FROM spellings
    QUALIFY edits <= 2 AND row_number() OVER (PARTITION BY isolation_country ORDER BY edits, country) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (isolation_country)
