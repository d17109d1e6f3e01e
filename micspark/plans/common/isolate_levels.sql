-- One level per isolate and antibiotic.
SELECT organism, genome_id, antibiotic, max(level) AS level FROM lab_concentrations GROUP BY ALL
