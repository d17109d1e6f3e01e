PIVOT (SELECT * FROM panel_median_mic)
ON antibiotic IN (
    'amikacin', 'ampicillin', 'ceftriaxone', 'ciprofloxacin', 'colistin', 'daptomycin', 'gentamicin',
    'imipenem', 'linezolid', 'meropenem', 'oxacillin', 'teicoplanin', 'tobramycin', 'vancomycin')
USING max(median_mic)
GROUP BY organism
