-- The pairs of the heatmap.
SELECT DISTINCT organism, antibiotic FROM drug_panels WHERE panel = 'heatmap'
