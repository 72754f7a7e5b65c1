WITH bills AS (
    SELECT DISTINCT *, upper(regexp_replace(reference, '[^A-Za-z0-9]', '', 'g')) AS mark
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE fs_line_item = 'Payables' AND debit_credit = 'C' AND amount_local > 0 AND mark <> ''
)
SELECT one.document_number AS first_document, one.line_item AS first_line,
       other.document_number AS second_document, other.line_item AS second_line, amount_local AS amount,
       abs(one.posting_date - other.posting_date)::INTEGER AS days_apart,
       levenshtein(one.mark, other.mark)::INTEGER AS edits
FROM bills AS one
JOIN bills AS other USING (company_code_key, amount_local)
WHERE one.document_number < other.document_number AND days_apart <= 30 AND edits <= 1
