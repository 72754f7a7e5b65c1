SELECT doc_type, doc_type_name, category,
       count(*) AS line_items,
       count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS total_amount
FROM fact_gl_posting
JOIN dim_document_type USING (doc_type_key)
GROUP BY ALL
ORDER BY documents DESC, doc_type
