-- What queries.benchmark_overlap returns for documents with unique ids, in DuckDB's dialect.
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM stretches JOIN windows USING (size, phrase))
SELECT id AS doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
