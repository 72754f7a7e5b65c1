WITH subtotals AS (
    SELECT fiscal_year,
           (3 - grouping(account_type) - grouping(account_group) - grouping(fs_line_item))::INTEGER AS depth,
           account_type, account_group, fs_line_item,
           coalesce(sum(if(debit_credit = 'C', amount_local, -amount_local)), 0)::DECIMAL(28,2) AS net_local,
           coalesce(sum(if(debit_credit = 'C', amount_usd, -amount_usd)), 0)::DECIMAL(28,2) AS net_usd
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    JOIN {{fiscal_calendar}} USING (fiscal_period_key)
    WHERE debit_credit IN ('D', 'C') AND account_type IN ('Revenue', 'Expense')
    GROUP BY fiscal_year, ROLLUP (account_type, account_group, fs_line_item)
)
SELECT *,
       net_local / (SELECT nullif(net_local, 0) FROM subtotals AS revenue
                    WHERE revenue.fiscal_year = line.fiscal_year AND depth = 1
                      AND account_type = 'Revenue') AS share_of_revenue
FROM subtotals AS line
