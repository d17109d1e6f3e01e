-- Each laboratory record, once for every publication that it cites.
SELECT * REPLACE (unnest(list_distinct(pmid)) AS pmid) FROM lab
