SELECT profit_center, profit_center_name, segment, business_area,
       coalesce(sum(amount_local) FILTER (account_type = 'Revenue' AND debit_credit = 'C'), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_local) FILTER (account_type = 'Expense' AND debit_credit = 'D'), 0)::DECIMAL(28,2) AS expenses
FROM fact_gl_posting
JOIN dim_profit_center USING (profit_center_key)
JOIN dim_gl_account USING (gl_account_key)
GROUP BY ALL
ORDER BY revenue DESC, profit_center
