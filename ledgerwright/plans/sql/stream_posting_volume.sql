SELECT time_bucket(INTERVAL 15 MINUTES, entered_at) - to_minutes(earlier) AS span_start, category,
       count(*) AS lines,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM fact_gl_posting)
LEFT JOIN dim_document_type USING (doc_type_key)
GROUP BY ALL
