SELECT fiscal_period_key, count(*) AS lines, count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credit_total
FROM fact_gl_posting
GROUP BY ALL
