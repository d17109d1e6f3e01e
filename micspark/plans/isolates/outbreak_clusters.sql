WITH RECURSIVE origins AS (
    SELECT genome_id, min(isolation_country) AS isolation_country, TRY_CAST(min(collection_date) AS DATE) AS day
    FROM genomes
    GROUP BY genome_id
    HAVING count(DISTINCT [isolation_country, collection_date]) = 1
        AND regexp_full_match(min(collection_date), '\d{4}-\d\d-\d\d')
),
readings AS (SELECT * FROM isolate_levels JOIN origins USING (genome_id)),
links AS (
    SELECT organism, a.genome_id, b.genome_id AS other
    FROM readings a
    JOIN readings b USING (organism, isolation_country, antibiotic)
    WHERE a.genome_id <> b.genome_id AND abs(a.day - b.day) <= 14
    GROUP BY ALL
    HAVING count(*) >= 5 AND max(abs(a.level - b.level)) <= 1
),
reach AS (
    SELECT organism, genome_id, genome_id AS origin FROM links
    UNION
    SELECT organism, other, origin FROM reach JOIN links USING (organism, genome_id)
)
SELECT organism, genome_id, isolation_country, min(origin) AS cluster_id, count(*) AS cluster_size
FROM reach
JOIN origins USING (genome_id)
GROUP BY ALL
