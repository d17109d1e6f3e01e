SELECT * FROM normalize_records JOIN clinical_panel USING (organism, antibiotic)
