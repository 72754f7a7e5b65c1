SELECT table_name, code, row_number() OVER (PARTITION BY table_name ORDER BY code) AS member_key,
       member_name, attribute_1, attribute_2, attribute_3
FROM (
    SELECT 'dim_company_code', * FROM dim_company_code
    UNION ALL SELECT 'dim_gl_account', * FROM dim_gl_account
    UNION ALL SELECT 'dim_cost_center', * FROM dim_cost_center
    UNION ALL SELECT 'dim_profit_center', *, NULL FROM dim_profit_center
    UNION ALL SELECT 'dim_document_type', *, NULL, NULL FROM dim_document_type
) AS members (table_name, stored_key, code, member_name, attribute_1, attribute_2, attribute_3)
