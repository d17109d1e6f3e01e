WITH RECURSIVE links AS (SELECT DISTINCT pmid, genome_id FROM lab_citations WHERE genome_id IS NOT NULL),
sharing AS (SELECT DISTINCT a.pmid, b.pmid AS other FROM links a JOIN links b USING (genome_id)),
reach AS (
    SELECT pmid, pmid AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN sharing USING (pmid) WHERE origin < other
),
members AS (SELECT pmid, min(origin) AS family_id FROM reach GROUP BY pmid)
SELECT *
FROM members
JOIN (
    SELECT family_id, count(DISTINCT pmid) AS family_publications, count(DISTINCT genome_id) AS family_isolates
    FROM members JOIN links USING (pmid) GROUP BY family_id
) USING (family_id)
