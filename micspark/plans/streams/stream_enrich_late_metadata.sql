SELECT id AS record_id, genome_id, organism, antibiotic, fetched_at, isolation_country, metadata_at
FROM lab
LEFT JOIN latest_country USING (genome_id)
