WITH source AS (
    SELECT printf('%010d', document_id) AS document_number, document_id, amount_local AS source_amount
    FROM {{convert_currency}}
), ledger AS (
    SELECT document_number,
           coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS ledger_amount
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    GROUP BY document_number
)
SELECT document_number, source_amount, ledger_amount,
       (source_amount - ledger_amount)::DECIMAL(28,2) AS difference,
       CASE WHEN ledger_amount IS NULL THEN 'source_only'
            WHEN document_id IS NULL THEN 'ledger_only'
            WHEN source_amount IS NULL THEN 'unpriced'
            WHEN difference = 0 THEN 'matched'
            ELSE 'different' END AS status
FROM source
FULL JOIN ledger USING (document_number)
