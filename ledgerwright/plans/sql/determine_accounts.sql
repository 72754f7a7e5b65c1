WITH chart AS (
    SELECT list(gl_account ORDER BY gl_account) FILTER (account_type = 'Asset') AS assets,
           list(gl_account ORDER BY gl_account) FILTER (account_type = 'Liability') AS liabilities,
           list(gl_account ORDER BY gl_account) FILTER (account_type = 'Revenue') AS revenues,
           list(gl_account ORDER BY gl_account) FILTER (account_type = 'Expense') AS expenses,
           min(gl_account) FILTER (fs_line_item = 'Receivables') AS receivables,
           min(gl_account) FILTER (fs_line_item = 'Payables') AS payables,
           min(gl_account) FILTER (fs_line_item = 'PPE') AS ppe,
           min(gl_account) FILTER (fs_line_item = 'Cash') AS cash
    FROM dim_gl_account
), candidates AS (
    SELECT doc_type, category,
           (SELECT CASE category WHEN 'AR' THEN [receivables] WHEN 'AP' THEN expenses WHEN 'Asset' THEN [ppe]
                                 ELSE list_concat(expenses, assets) END FROM chart) AS debits,
           (SELECT CASE category WHEN 'AR' THEN revenues WHEN 'AP' THEN [payables] WHEN 'Asset' THEN [cash]
                                 ELSE list_concat(revenues, liabilities) END FROM chart) AS credits
    FROM dim_document_type
), counted AS (
    SELECT *, nullif(len(debits), 0) AS debit_count, nullif(len(credits), 0) AS credit_count
    FROM candidates
)
SELECT document_id, category,
       debits[(account_selector % debit_count + debit_count) % debit_count + 1] AS debit_account,
       credits[(account_selector % credit_count + credit_count) % credit_count + 1] AS credit_account
FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
LEFT JOIN counted USING (doc_type)
