SELECT
    folder, run_id, taxon_id, page_no, CAST(place AS INTEGER) AS "position",
    CASE WHEN json_type(record, 'id') = 'VARCHAR' THEN record ->> 'id' END AS record_id,
    CASE WHEN json_type(record, 'genome_id') = 'VARCHAR' THEN record ->> 'genome_id' END AS genome_id,
    CAST(record AS VARCHAR) AS record_json
FROM (SELECT *, unnest(items) AS record, generate_subscripts(items, 1) AS place FROM page_trail)
