SELECT *, row_count > 0 AS has_rows
FROM (
    SELECT 'dim_company_code', 1, 'Company Code', count(*) FROM dim_company_code
    UNION ALL SELECT 'dim_gl_account', 2, 'Gl Account', count(*) FROM dim_gl_account
    UNION ALL SELECT 'dim_cost_center', 3, 'Cost Center', count(*) FROM dim_cost_center
    UNION ALL SELECT 'dim_profit_center', 4, 'Profit Center', count(*) FROM dim_profit_center
    UNION ALL SELECT 'dim_fiscal_period', 5, 'Fiscal Period', 48
    UNION ALL SELECT 'dim_document_type', 6, 'Document Type', count(*) FROM dim_document_type
    UNION ALL SELECT 'fact_gl_posting', 7, 'Gl Posting', count(*) FROM fact_gl_posting
) AS counts (table_name, place, label, row_count)
ORDER BY place
