SELECT DISTINCT genome_id FROM lab WHERE genome_id IS NOT NULL
