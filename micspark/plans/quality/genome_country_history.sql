SELECT
    genome_id, CAST(row_number() OVER history AS INTEGER) AS version, isolation_country,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM (
    SELECT *
    FROM (SELECT genome_id, fetched_at, max(isolation_country) AS isolation_country FROM genomes GROUP BY ALL)
    QUALIFY [isolation_country]
        IS DISTINCT FROM lag([isolation_country]) OVER (PARTITION BY genome_id ORDER BY fetched_at)
)
WINDOW history AS (PARTITION BY genome_id ORDER BY fetched_at)
