WITH lines AS (
    SELECT document_number, debit_credit, gl_account, amount_local::DOUBLE AS amount,
           sum(amount_local) OVER (PARTITION BY document_number, debit_credit) AS side_total
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE amount_local > 0
)
SELECT credit.gl_account AS credit_account, debit.gl_account AS debit_account,
       sum(debit.amount * credit.amount / credit.side_total) AS amount,
       count(DISTINCT document_number) AS documents
FROM lines AS debit
JOIN lines AS credit USING (document_number)
WHERE debit.debit_credit = 'D' AND credit.debit_credit = 'C'
GROUP BY ALL
