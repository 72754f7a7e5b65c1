SELECT document_number, line_item, company_code_key, gl_account_key, posting_date,
       coalesce(if(debit_credit = 'D', amount_local, -amount_local), 0) AS signed_amount,
       sum(signed_amount) OVER (PARTITION BY company_code_key, gl_account_key
                                ORDER BY posting_date, document_number, line_item)::DECIMAL(28,2) AS running_balance
FROM (SELECT DISTINCT * FROM fact_gl_posting)
WHERE debit_credit IN ('D', 'C')
  AND company_code_key IS NOT NULL AND gl_account_key IS NOT NULL AND posting_date IS NOT NULL
