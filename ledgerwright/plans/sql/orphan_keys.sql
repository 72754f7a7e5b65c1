SELECT key_column, key_value, count(*) AS lines, count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS amount
FROM (
    SELECT 'company_code_key' AS key_column, company_code_key AS key_value, *
    FROM fact_gl_posting ANTI JOIN dim_company_code USING (company_code_key)
    UNION ALL SELECT 'gl_account_key', gl_account_key, *
    FROM fact_gl_posting ANTI JOIN dim_gl_account USING (gl_account_key)
    UNION ALL SELECT 'cost_center_key', cost_center_key, *
    FROM fact_gl_posting ANTI JOIN dim_cost_center USING (cost_center_key)
    UNION ALL SELECT 'profit_center_key', profit_center_key, *
    FROM fact_gl_posting ANTI JOIN dim_profit_center USING (profit_center_key)
    UNION ALL SELECT 'doc_type_key', doc_type_key, *
    FROM fact_gl_posting ANTI JOIN dim_document_type USING (doc_type_key)
    UNION ALL SELECT 'fiscal_period_key', fiscal_period_key, *
    FROM fact_gl_posting WHERE (fiscal_period_key BETWEEN 1 AND 48) IS NOT TRUE
)
GROUP BY ALL
