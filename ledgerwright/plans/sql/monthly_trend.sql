SELECT printf('%s-%02d', fiscal_year, calendar_month) AS period, revenue, expenses
FROM {{monthly_pnl}}
ORDER BY period
