SELECT company_code, company_name, country, currency,
       coalesce(sum(amount_local) FILTER (account_type = 'Revenue' AND debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_local) FILTER (account_type = 'Expense' AND debit_credit = 'D'), 0)::DECIMAL(28,2) AS expenses,
       count(DISTINCT document_number) AS documents
FROM fact_gl_posting
JOIN dim_company_code USING (company_code_key)
JOIN dim_gl_account USING (gl_account_key)
GROUP BY ALL
ORDER BY revenue DESC, company_code
