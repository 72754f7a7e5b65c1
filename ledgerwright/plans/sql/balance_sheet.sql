SELECT company_code, year::VARCHAR AS fiscal_year,
       if(account_type IN ('Revenue', 'Expense'), 'Result', account_type) AS section,
       if(account_type IN ('Revenue', 'Expense'), NULL, fs_line_item) AS fs_line_item,
       coalesce(sum(if((account_type = 'Asset') = (debit_credit = 'D'), amount_local, -amount_local)), 0)::DECIMAL(28,2) AS balance
FROM fact_gl_posting
JOIN dim_company_code USING (company_code_key)
JOIN dim_gl_account USING (gl_account_key)
JOIN range(2022, 2026) AS years (year) ON fiscal_period_key BETWEEN 1 AND (year - 2021) * 12
WHERE debit_credit IN ('D', 'C') AND account_type IN ('Asset', 'Liability', 'Equity', 'Revenue', 'Expense')
GROUP BY ALL
