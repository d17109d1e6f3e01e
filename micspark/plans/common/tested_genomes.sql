-- The metadata rows of genomes that have a laboratory record.
SELECT * FROM genomes WHERE genome_id IN (SELECT genome_id FROM lab)
