SELECT fiscal_year, calendar_month, month_name,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS total_debits,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS total_credits,
       (total_debits - total_credits)::DECIMAL(28,2) AS variance
FROM fact_gl_posting
JOIN {{fiscal_calendar}} USING (fiscal_period_key)
GROUP BY fiscal_year, calendar_month, month_name
ORDER BY fiscal_year, calendar_month
