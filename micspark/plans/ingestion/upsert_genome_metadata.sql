SELECT * RENAME (fetched_at AS version_at)
FROM (SELECT * EXCLUDE (remarks) FROM genomes UNION ALL SELECT * FROM lookup_answers WHERE genome_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY genome_id
    ORDER BY fetched_at DESC, isolation_country DESC NULLS LAST, host_name DESC NULLS LAST,
        host_group DESC NULLS LAST, host_common_name DESC NULLS LAST, collection_date DESC NULLS LAST,
        genome_quality DESC NULLS LAST, genome_status DESC NULLS LAST, sequencing_status DESC NULLS LAST)
