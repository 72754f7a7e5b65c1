SELECT account_group, fs_line_item,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS amount,
       count(DISTINCT document_number) AS documents
FROM fact_gl_posting
JOIN dim_gl_account USING (gl_account_key)
WHERE account_type = 'Expense' AND debit_credit = 'D'
GROUP BY ALL
ORDER BY amount DESC, account_group NULLS FIRST, fs_line_item NULLS FIRST
