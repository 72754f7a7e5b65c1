WITH lines AS (
    SELECT DISTINCT * FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE fs_line_item = 'Receivables' AND amount_local > 0
)
SELECT bill.document_number, bill.line_item, bill.amount_local,
       receipt.document_number AS receipt_document, receipt.entered_at AS settled_at
FROM (FROM lines WHERE debit_credit = 'D') AS bill
LEFT JOIN (FROM lines WHERE debit_credit = 'C' AND trim(reference, ' ') <> '') AS receipt
       ON receipt.company_code_key = bill.company_code_key AND receipt.reference = bill.reference
      AND receipt.amount_local = bill.amount_local
      AND receipt.entered_at BETWEEN bill.entered_at AND bill.entered_at + INTERVAL 90 DAYS
QUALIFY row_number() OVER (PARTITION BY bill.document_number, bill.line_item
                           ORDER BY receipt.entered_at, receipt.document_number) = 1
