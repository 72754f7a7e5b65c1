SELECT tax_code, year(posting_date)::INTEGER AS posting_year, count(*) AS lines,
       count(DISTINCT document_number) AS documents, coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS amount
FROM fact_gl_posting
JOIN dim_gl_account USING (gl_account_key)
WHERE account_type = 'Expense' AND debit_credit = 'D'
GROUP BY ALL
