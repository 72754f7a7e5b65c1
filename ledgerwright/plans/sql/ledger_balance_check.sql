SELECT coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credit_total,
       abs(debit_total - credit_total) < 0.01 AS balanced
FROM fact_gl_posting
