SELECT
    id AS record_id, genome_id, genome_name, taxon_id, antibiotic, measurement, measurement_sign,
    mic AS measurement_value, measurement_unit, laboratory_typing_method, evidence,
    CASE WHEN len(pmid) = 0 THEN ''
        ELSE array_to_string(list_transform(pmid, lambda p: coalesce(CAST(p AS VARCHAR), 'None')), ';') END AS pmid,
    date_inserted, organism, year_inserted
FROM lab
