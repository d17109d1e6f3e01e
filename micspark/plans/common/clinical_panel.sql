-- The clinically critical pairs.
SELECT DISTINCT organism, antibiotic FROM drug_panels WHERE panel = 'clinical'
