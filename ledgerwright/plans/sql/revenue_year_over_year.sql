WITH months AS (
    SELECT profit_center, fiscal_period_key AS booked, sum(amount_local) AS amount
    FROM fact_gl_posting
    JOIN dim_profit_center USING (profit_center_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE account_type = 'Revenue' AND debit_credit = 'C' AND fiscal_period_key BETWEEN 1 AND 48
    GROUP BY ALL
)
SELECT profit_center, period AS fiscal_period_key,
       coalesce(sum(amount) FILTER (booked = period), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount) FILTER (booked BETWEEN period - (period - 1) % 12 AND period), 0)::DECIMAL(28,2) AS ytd_revenue,
       coalesce(sum(amount) FILTER (booked BETWEEN period - 11 AND period), 0)::DECIMAL(28,2) AS trailing_revenue,
       if(period > 12, coalesce(sum(amount) FILTER (booked = period - 12), 0), NULL)::DECIMAL(28,2) AS prior_year_revenue,
       CASE WHEN prior_year_revenue > 0 THEN (revenue - prior_year_revenue) / prior_year_revenue END AS growth
FROM (SELECT *, unnest(range(1, 49)) AS period FROM months)
GROUP BY profit_center, period
