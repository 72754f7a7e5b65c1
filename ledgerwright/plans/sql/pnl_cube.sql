SELECT grouping(country, segment, fiscal_year)::INTEGER AS totalled, country, segment, fiscal_year,
       coalesce(sum(amount_local) FILTER (account_type = 'Revenue' AND debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_local) FILTER (account_type = 'Expense' AND debit_credit = 'D'), 0)::DECIMAL(28,2) AS expenses,
       count(DISTINCT document_number) AS documents
FROM fact_gl_posting
JOIN dim_company_code USING (company_code_key)
JOIN dim_profit_center USING (profit_center_key)
JOIN dim_gl_account USING (gl_account_key)
JOIN {{fiscal_calendar}} USING (fiscal_period_key)
GROUP BY CUBE (country, segment, fiscal_year)
HAVING count(*) > 0
