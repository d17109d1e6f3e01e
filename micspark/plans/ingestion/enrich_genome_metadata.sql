SELECT
    id AS record_id, genome_id, organism, antibiotic, measurement, measurement_sign, mic AS measurement_value,
    measurement_unit, laboratory_typing_method, year_inserted,
    isolation_country, host_name, host_group, collection_date, genome_quality
FROM lab
LEFT JOIN genomes USING (genome_id)
