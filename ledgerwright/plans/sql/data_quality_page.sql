SELECT panel, item, measure, figure::DECIMAL(28,2) AS figure
FROM (
    SELECT 'balance', printf('%s-%02d', fiscal_year, calendar_month),
           unnest(['total_debits', 'total_credits', 'variance']),
           unnest([total_debits, total_credits, variance])
    FROM {{monthly_balance_check}}
    UNION ALL
    SELECT 'ledger', 'all', unnest(['debit_total', 'credit_total']), unnest([debit_total, credit_total])
    FROM {{ledger_balance_check}}
    UNION ALL
    SELECT 'doc_type', doc_type,
           unnest(['line_items', 'documents', 'total_amount']),
           unnest([line_items, documents, total_amount])
    FROM {{document_type_summary}}
    UNION ALL
    SELECT 'tables', label, 'row_count', row_count FROM {{table_stats}}
) AS figures (panel, item, measure, figure)
