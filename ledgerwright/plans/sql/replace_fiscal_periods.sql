SELECT fiscal_period_key, replaced, count(*) AS lines, count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credit_total
FROM (
    SELECT *, true AS replaced FROM {{build_postings}} WHERE fiscal_period_key IN (46, 47, 48)
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM fact_gl_posting WHERE (fiscal_period_key IN (46, 47, 48)) IS NOT TRUE
)
GROUP BY ALL
