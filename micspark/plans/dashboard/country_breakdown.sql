SELECT
    isolation_country,
    CAST(sum(records) AS BIGINT) AS total_records,
    '<b>' || isolation_country || '</b><br>'
        || string_agg(format('  {}: {:,}', organism, records), '<br>' ORDER BY records DESC, organism) AS hover
FROM country_organism_counts
GROUP BY isolation_country
