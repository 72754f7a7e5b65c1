WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([document_number, reference]) AS source, unnest([reference, document_number]) AS target
    FROM fact_gl_posting
    WHERE reference <> document_number AND reference IN (SELECT document_number FROM fact_gl_posting)
), reach AS (
    SELECT source, target FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT source AS document_number, min(target) AS first_document, max(target) AS last_document,
       count(*) AS chain_size
FROM reach
GROUP BY source
