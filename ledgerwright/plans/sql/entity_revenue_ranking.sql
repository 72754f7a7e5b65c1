SELECT company_code, company_name, country, revenue,
       row_number() OVER (ORDER BY revenue, company_code)::INTEGER AS place
FROM {{company_pnl}}
WHERE revenue > 0
ORDER BY place
