SELECT check_name, figure::DECIMAL(28,2) AS figure
FROM (
    SELECT table_name AS check_name, row_count AS figure FROM {{table_stats}}
    UNION ALL SELECT 'debit_total', sum(amount_local) FROM fact_gl_posting WHERE debit_credit = 'D'
    UNION ALL SELECT 'credit_total', sum(amount_local) FROM fact_gl_posting WHERE debit_credit = 'C'
    UNION ALL SELECT 'first_unbalanced_period', min((fiscal_year::INTEGER - 2022) * 12 + calendar_month)
              FROM {{monthly_balance_check}} WHERE variance <> 0
    UNION ALL SELECT 'repeated_company_key', min(company_code_key)
              FROM (FROM dim_company_code QUALIFY count(*) OVER (PARTITION BY company_code_key) > 1)
)
