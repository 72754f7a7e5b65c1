WITH lines AS (
    SELECT *,
           sum(amount_local) OVER (PARTITION BY company_code_key, debit_credit
                                   ORDER BY posting_date, document_number, line_item) AS high,
           high - amount_local AS low
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE fs_line_item = 'Receivables' AND amount_local > 0 AND posting_date IS NOT NULL
)
SELECT debit.document_number AS debit_document, debit.line_item AS debit_line,
       credit.document_number AS credit_document, credit.line_item AS credit_line, company_code_key,
       (least(debit.high, credit.high) - greatest(debit.low, credit.low))::DECIMAL(18,2) AS applied,
       (credit.posting_date - debit.posting_date)::INTEGER AS days
FROM lines AS debit
JOIN lines AS credit USING (company_code_key)
WHERE debit.debit_credit = 'D' AND credit.debit_credit = 'C'
  AND debit.low < credit.high AND credit.low < debit.high
