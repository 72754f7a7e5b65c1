WITH lines AS (
    SELECT DISTINCT *,
           nullif(translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS item
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    JOIN dim_company_code USING (company_code_key)
    WHERE fs_line_item = 'Payables' AND debit_credit IN ('D', 'C') AND posting_date <= DATE '2025-12-31'
), items AS (
    SELECT company_code, sum(if(debit_credit = 'C', amount_local, -amount_local)) AS balance,
           DATE '2025-12-31' - min(posting_date) AS age
    FROM lines
    GROUP BY company_code, item, if(item IS NULL, (document_number, line_item), NULL)
)
SELECT company_code,
       CASE WHEN balance < 0 THEN 'unapplied' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       count(*) AS items, sum(balance)::DECIMAL(28,2) AS open_amount
FROM items
WHERE balance <> 0
GROUP BY ALL
