SELECT company_code, fiscal_period_key,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS expenses,
       count(*) AS lines
FROM fact_gl_posting
JOIN dim_company_code USING (company_code_key)
JOIN dim_gl_account USING (gl_account_key)
WHERE account_type IN ('Revenue', 'Expense') AND fiscal_period_key BETWEEN 1 AND 48
GROUP BY ALL
