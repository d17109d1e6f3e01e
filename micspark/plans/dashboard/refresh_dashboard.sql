SELECT dataset, row_count, CAST(records AS BIGINT) AS records
FROM (
    SELECT 'cohort_filter_options' AS dataset, count(*) AS row_count, NULL AS records FROM cohort_filter_options
    UNION ALL SELECT 'cohort_kpis', count(*), sum(total_records) FROM cohort_kpis
    UNION ALL SELECT 'cohort_by_organism', count(*), coalesce(sum(records), 0) FROM cohort_by_organism
    UNION ALL SELECT 'cohort_trend', count(*), coalesce(sum(records), 0) FROM cohort_trend
    UNION ALL SELECT 'panel_median_mic', count(*), coalesce(sum(n), 0) FROM panel_median_mic
    UNION ALL SELECT 'mic_matrix', count(*), NULL FROM mic_matrix
    UNION ALL SELECT 'top_antibiotics_for_organism', count(*), coalesce(sum(times_tested), 0)
        FROM top_antibiotics_for_organism
    UNION ALL SELECT 'country_breakdown', count(*), coalesce(sum(total_records), 0) FROM country_breakdown
    UNION ALL SELECT 'africa_spotlight', count(*), coalesce(sum(records), 0) FROM africa_spotlight
    UNION ALL SELECT 'africa_share', count(*), sum(region_records) FROM africa_share
)
