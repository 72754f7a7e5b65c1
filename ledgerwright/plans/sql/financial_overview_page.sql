SELECT panel, item, measure, figure::DECIMAL(28,2) AS figure
FROM (
    SELECT 'kpi', 'all',
           unnest(['total_revenue', 'total_expenses', 'net_income', 'margin_pct']),
           unnest([total_revenue, total_expenses, net_income, margin_pct])
    FROM {{kpi_summary}}
    UNION ALL
    SELECT 'trend', period, unnest(['revenue', 'expenses']), unnest([revenue, expenses])
    FROM {{monthly_trend}}
    UNION ALL
    SELECT 'entity', company_code, 'revenue', revenue FROM {{entity_revenue_ranking}}
    UNION ALL
    SELECT 'expense', fs_line_item, unnest(['amount', 'share_pct']), unnest([amount, share_pct])
    FROM {{expense_share}}
    UNION ALL
    SELECT 'tables', label, 'row_count', row_count FROM {{table_stats}}
) AS figures (panel, item, measure, figure)
WHERE EXISTS (FROM fact_gl_posting)
