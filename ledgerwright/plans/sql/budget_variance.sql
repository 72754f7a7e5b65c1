WITH plans AS (
    SELECT cost_center_key, gl_account_key, fiscal_period_key, arg_max(amount, (version, budget_id)) AS planned
    FROM budgets WHERE status = 'approved' AND amount IS NOT NULL GROUP BY ALL
), spending AS (
    SELECT cost_center_key, gl_account_key, fiscal_period_key, sum(amount_local) AS spent
    FROM fact_gl_posting WHERE debit_credit = 'D' GROUP BY ALL
), periods AS (
    SELECT cost_center, fiscal_period_key,
           coalesce(sum(spent), 0)::DECIMAL(28,2) AS actual,
           coalesce(sum(planned), 0)::DECIMAL(28,2) AS budget,
           coalesce(sum(spent) FILTER (planned IS NULL), 0)::DECIMAL(28,2) AS unbudgeted,
           (actual - budget)::DECIMAL(28,2) AS variance
    FROM (FROM spending FULL JOIN plans USING (cost_center_key, gl_account_key, fiscal_period_key))
    JOIN dim_cost_center USING (cost_center_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE account_type = 'Expense' AND fiscal_period_key BETWEEN 1 AND 48
    GROUP BY cost_center, fiscal_period_key
)
SELECT *, if(budget > 0, variance::DOUBLE / budget::DOUBLE, NULL) AS variance_share,
       (sum(variance) OVER (PARTITION BY cost_center, (fiscal_period_key - 1) // 12
                            ORDER BY fiscal_period_key))::DECIMAL(28,2) AS ytd_variance
FROM periods
