WITH lines AS (
    SELECT DISTINCT *,
           nullif(translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS item
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    JOIN dim_company_code USING (company_code_key)
    WHERE fs_line_item = 'Payables' AND amount_local > 0
)
SELECT company_code, created_by, count(DISTINCT item) AS cases,
       sum(amount_local)::DECIMAL(28,2) AS paid
FROM (FROM lines WHERE debit_credit = 'D')
SEMI JOIN (FROM lines WHERE debit_credit = 'C') USING (company_code, created_by, item)
GROUP BY ALL
