WITH movements AS (
    SELECT company_code, gl_account, fiscal_period_key AS booked,
           sum(amount_local) FILTER (debit_credit = 'D') AS debited,
           sum(amount_local) FILTER (debit_credit = 'C') AS credited,
           coalesce(debited, 0) - coalesce(credited, 0) AS change
    FROM fact_gl_posting
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE debit_credit IN ('D', 'C') AND fiscal_period_key BETWEEN 1 AND 48
    GROUP BY company_code, gl_account, fiscal_period_key
)
SELECT company_code, gl_account, fiscal_period_key,
       coalesce(sum(change) FILTER (booked < fiscal_period_key), 0)::DECIMAL(28,2) AS opening_balance,
       coalesce(sum(debited) FILTER (booked = fiscal_period_key), 0)::DECIMAL(28,2) AS debits,
       coalesce(sum(credited) FILTER (booked = fiscal_period_key), 0)::DECIMAL(28,2) AS credits,
       sum(change)::DECIMAL(28,2) AS closing_balance
FROM movements
JOIN range(1, 49) AS periods (fiscal_period_key) ON booked <= fiscal_period_key
GROUP BY ALL
