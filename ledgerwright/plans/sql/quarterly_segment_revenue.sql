SELECT fiscal_year, calendar_quarter, segment,
       coalesce(sum(amount_local) FILTER (account_type = 'Revenue' AND debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue
FROM fact_gl_posting
JOIN dim_profit_center USING (profit_center_key)
JOIN dim_gl_account USING (gl_account_key)
JOIN {{fiscal_calendar}} USING (fiscal_period_key)
GROUP BY ALL
ORDER BY fiscal_year, calendar_quarter, segment NULLS FIRST
