-- What queries.archived_pages returns for pages with unique ids, in DuckDB's dialect.
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_page < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_page, NULL) AS refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             min(page_id) OVER (PARTITION BY html) AS first_page
      FROM pages)
