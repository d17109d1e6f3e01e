-- Each genome's latest metadata.
SELECT genome_id, isolation_country, collection_date, fetched_at AS metadata_at
FROM genomes
QUALIFY row_number() OVER (
    PARTITION BY genome_id
    ORDER BY fetched_at DESC, isolation_country DESC NULLS LAST, collection_date DESC NULLS LAST) = 1
