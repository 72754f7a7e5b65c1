SELECT cost_center, fiscal_year,
       row_number() OVER (PARTITION BY cost_center, fiscal_year
                          ORDER BY amount_local DESC, document_number, line_item)::INTEGER AS place,
       document_number, line_item, amount_local, document_header_text
FROM (SELECT DISTINCT * FROM fact_gl_posting)
JOIN dim_cost_center USING (cost_center_key)
JOIN {{fiscal_calendar}} USING (fiscal_period_key)
WHERE debit_credit = 'D' AND amount_local IS NOT NULL
QUALIFY place <= 3
