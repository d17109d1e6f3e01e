SELECT *
FROM normalize_records
WHERE taxon_id IN (SELECT taxon_id FROM pathogens)
QUALIFY 5000 >= row_number() OVER (
    PARTITION BY taxon_id
    ORDER BY genome_id, record_id, genome_name, antibiotic, measurement, measurement_sign, measurement_value,
        measurement_unit, laboratory_typing_method, pmid, date_inserted)
