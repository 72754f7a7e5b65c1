SELECT panel, item, period, measure, figure::DECIMAL(28,2) AS figure
FROM (
    SELECT 'profit_center', profit_center, 'all',
           unnest(['revenue', 'expenses']), unnest([revenue, expenses])
    FROM {{profit_center_pnl}}
    UNION ALL
    SELECT 'segment', segment, fiscal_year || '-Q' || calendar_quarter, 'revenue', revenue
    FROM {{quarterly_segment_revenue}}
    UNION ALL
    SELECT 'cost_center', cost_center, 'all',
           unnest(['total_spend', 'documents']), unnest([total_spend, documents])
    FROM {{cost_center_spend}}
) AS figures (panel, item, period, measure, figure)
