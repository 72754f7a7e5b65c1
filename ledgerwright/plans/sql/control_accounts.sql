SELECT fs_line_item, gl_account, gl_account_key,
       count(document_number) AS lines,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debits,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credits
FROM (SELECT DISTINCT ON (fs_line_item) * FROM dim_gl_account ORDER BY fs_line_item, gl_account)
LEFT JOIN fact_gl_posting USING (gl_account_key)
WHERE fs_line_item IS NOT NULL
GROUP BY ALL
