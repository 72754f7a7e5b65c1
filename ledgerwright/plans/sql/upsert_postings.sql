WITH built AS {{build_postings}}
SELECT document_number, line_item, gl_account_key, fiscal_period_key, amount_local, debit_credit,
       if(document_number IN (SELECT document_number FROM fact_gl_posting), 'replaced', 'inserted') AS origin
FROM built
UNION ALL
SELECT DISTINCT document_number, line_item, gl_account_key, fiscal_period_key, amount_local, debit_credit, 'kept'
FROM fact_gl_posting
ANTI JOIN built USING (document_number)
