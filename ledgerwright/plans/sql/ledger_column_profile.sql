WITH frequencies AS (
    SELECT column_name, value, sum(weight) AS n,
           column_name IN ('document_number', 'debit_credit', 'tax_code', 'reference',
                           'document_header_text', 'created_by') AS is_text
    -- A weightless row of nulls lists the columns of an empty ledger too.
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM fact_gl_posting UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0)::BIGINT AS top_count,
       if(is_text, coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0), NULL)::BIGINT AS blank_count,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM frequencies
GROUP BY column_name, is_text
