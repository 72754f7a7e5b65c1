-- The checks below read the built lines in place of the given ledger.
WITH fact_gl_posting AS {{build_postings}}
SELECT table_name, row_count, debit_total, credit_total, balanced
FROM {{table_stats}}
LEFT JOIN {{ledger_balance_check}} ON table_name = 'fact_gl_posting'
