SELECT fiscal_year, calendar_month, month_name, calendar_quarter,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS expenses,
       coalesce(sum(if(debit_credit = 'C', amount_local, -amount_local)), 0)::DECIMAL(28,2) AS net_amount
FROM fact_gl_posting
JOIN dim_gl_account USING (gl_account_key)
JOIN {{fiscal_calendar}} USING (fiscal_period_key)
WHERE account_type IN ('Revenue', 'Expense')
GROUP BY ALL
ORDER BY fiscal_year, calendar_month
