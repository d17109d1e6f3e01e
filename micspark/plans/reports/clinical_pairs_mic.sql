SELECT * FROM pair_statistics JOIN clinical_panel USING (organism, antibiotic) WHERE n >= 10 ORDER BY ALL
