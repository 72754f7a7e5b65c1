WITH balances AS (
    SELECT company_code, fiscal_year, gl_account,
           sum(if(debit_credit = 'D', amount_local, -amount_local)) AS balance
    FROM fact_gl_posting
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    JOIN {{fiscal_calendar}} USING (fiscal_period_key)
    WHERE debit_credit IN ('D', 'C') AND account_type IN ('Revenue', 'Expense')
    GROUP BY ALL
)
SELECT company_code, fiscal_year, gl_account, if(balance > 0, 'C', 'D') AS debit_credit,
       abs(balance)::DECIMAL(28,2) AS amount
FROM balances
WHERE balance <> 0
UNION ALL
SELECT company_code, fiscal_year, (SELECT min(gl_account) FROM dim_gl_account WHERE account_type = 'Equity'),
       if(sum(balance) > 0, 'D', 'C'), abs(sum(balance))::DECIMAL(28,2)
FROM balances
GROUP BY company_code, fiscal_year
HAVING sum(balance) <> 0
