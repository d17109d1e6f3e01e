-- Records of any evidence that give a usable concentration for a known genome and drug.
SELECT *, CAST(round(log2(CASE WHEN mic > 0 AND isfinite(mic) THEN mic END)) AS INTEGER) AS level
FROM typed_records
WHERE measurement_unit = 'mg/L' AND genome_id IS NOT NULL AND antibiotic IS NOT NULL AND mic > 0 AND isfinite(mic)
