SELECT
    genome_id,
    count(lookup_id) AS attempts,
    CASE WHEN count(lookup_id) = 0 THEN 'never_asked'
         WHEN bool_or(http_status = 200 AND json_valid(body)) THEN 'not_found'
         ELSE 'request_failed' END AS reason
FROM (
    SELECT genome_id FROM distinct_genome_ids
    EXCEPT SELECT genome_id FROM genomes
    EXCEPT SELECT genome_id FROM lookup_answers
)
LEFT JOIN lookup_responses ON list_contains(genome_ids, genome_id)
GROUP BY genome_id
