WITH lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM fact_gl_posting)
    QUALIFY count(*) OVER (PARTITION BY document_number) = 2
), transfers AS (
    SELECT document_number, company_code_key, amount_local AS amount,
           debit.gl_account_key AS debited, credit.gl_account_key AS credited,
           row_number() OVER (PARTITION BY company_code_key, amount_local, debited, credited
                              ORDER BY document_number) AS turn
    FROM lines AS debit
    JOIN lines AS credit USING (document_number, company_code_key, amount_local)
    WHERE debit.debit_credit = 'D' AND credit.debit_credit = 'C' AND amount_local > 0 AND debited <> credited
)
SELECT one.document_number AS first_document, other.document_number AS second_document, company_code_key, amount
FROM transfers AS one
JOIN transfers AS other USING (company_code_key, amount, turn)
WHERE one.debited = other.credited AND one.credited = other.debited
  AND one.document_number < other.document_number
