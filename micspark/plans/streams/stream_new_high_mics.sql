SELECT *, max(mic) OVER (
    PARTITION BY isolation_country, organism, antibiotic
    ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
FROM (
    SELECT isolation_country, organism, antibiotic, fetched_at, max(mic) AS mic
    FROM lab_concentrations
    JOIN clinical_panel USING (organism, antibiotic)
    JOIN latest_country USING (genome_id)
    WHERE isolation_country IS NOT NULL
    GROUP BY ALL
)
QUALIFY previous_high IS NULL OR mic > previous_high
