WITH totals AS (
    SELECT sum(revenue) AS revenue, sum(expenses) AS expenses, sum(revenue - expenses) AS net
    FROM {{monthly_pnl}}
    HAVING count(*) > 0
)
SELECT revenue::DECIMAL(28,2) AS total_revenue,
       expenses::DECIMAL(28,2) AS total_expenses,
       net::DECIMAL(28,2) AS net_income,
       -- Whole numbers keep the rounding exact.
       if(revenue > 0,
          sign(net) * ((abs(net) * 200000 + revenue * 100)::HUGEINT // (revenue * 200)::HUGEINT) * 0.1,
          0)::DECIMAL(28,1) AS margin_pct
FROM totals
