SELECT DISTINCT document_number, line_item,
       CASE WHEN (debit_credit IN ('D', 'C')) IS NOT TRUE THEN 'side'
            WHEN amount_local IS NULL OR amount_local < 0 THEN 'amount'
            WHEN company_code IS NULL THEN 'company'
            WHEN gl_account IS NULL THEN 'account'
            WHEN (fiscal_period_key BETWEEN 1 AND 48) IS NOT TRUE THEN 'period'
            ELSE 'loaded' END AS status,
       amount_local, entered_at
FROM fact_gl_posting
LEFT JOIN dim_company_code USING (company_code_key)
LEFT JOIN dim_gl_account USING (gl_account_key)
