SELECT account_type,
       (row_number() OVER (PARTITION BY account_type ORDER BY gl_account) - 1)::INTEGER AS position,
       gl_account, gl_account_key,
       count(document_number) AS lines,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debits,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credits
FROM dim_gl_account
LEFT JOIN fact_gl_posting USING (gl_account_key)
WHERE account_type IS NOT NULL
GROUP BY account_type, gl_account, gl_account_key
