SELECT report, CAST(line_no AS INTEGER) AS line_no, label, n
FROM (
    SELECT
        'q1_records_by_organism' AS report, row_number() OVER (ORDER BY total_records DESC, organism) AS line_no,
        organism AS label, total_records AS n
    FROM organism_summary
    UNION ALL
    SELECT
        'q2_top_antibiotics_per_organism',
        row_number() OVER (ORDER BY total_records DESC, organism, times_tested DESC, antibiotic NULLS LAST),
        concat(organism, '|', antibiotic), times_tested
    FROM top_antibiotics_per_organism JOIN organism_summary USING (organism)
    UNION ALL
    SELECT
        'q3_organism_antibiotic_mic_summary',
        row_number() OVER (ORDER BY times_tested DESC, organism, antibiotic NULLS LAST),
        concat(organism, '|', antibiotic), times_tested
    FROM top_pairs_mic
    UNION ALL
    SELECT
        'q4_records_by_year_organism', row_number() OVER (ORDER BY year_inserted, records DESC, organism),
        concat(year_inserted, '|', organism), records
    FROM yearly_coverage
    UNION ALL
    SELECT
        'q5_typing_methods', row_number() OVER (ORDER BY n DESC, laboratory_typing_method),
        laboratory_typing_method, n
    FROM typing_methods
    UNION ALL
    SELECT
        'q6_key_clinical_pairs_mic', row_number() OVER (ORDER BY organism, antibiotic),
        concat(organism, '|', antibiotic), n
    FROM clinical_pairs_mic
)
