SELECT DISTINCT document_number, line_item, company_code, gl_account, account_type, fs_line_item,
       cost_center, department, profit_center, segment, doc_type, fiscal_year, fiscal_period,
       line.posting_date, amount_local, debit_credit
FROM fact_gl_posting AS line
LEFT JOIN dim_company_code USING (company_code_key)
LEFT JOIN dim_gl_account USING (gl_account_key)
LEFT JOIN dim_cost_center USING (cost_center_key)
LEFT JOIN dim_profit_center USING (profit_center_key)
LEFT JOIN dim_document_type USING (doc_type_key)
LEFT JOIN {{fiscal_calendar}} USING (fiscal_period_key)
