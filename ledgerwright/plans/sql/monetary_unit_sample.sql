WITH debits AS (
    SELECT document_number, line_item, company_code, amount_local,
           sum(amount_local) OVER (PARTITION BY company_code ORDER BY document_number, line_item)::DECIMAL(28,2) AS cumulative_amount
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_company_code USING (company_code_key)
    WHERE debit_credit = 'D' AND amount_local > 0
)
SELECT *,
       (floor(cumulative_amount + 50000)::HUGEINT // 100000
        - floor(cumulative_amount - amount_local + 50000)::HUGEINT // 100000)::BIGINT AS hits
FROM debits
WHERE hits > 0
