WITH lines AS (
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE debit_credit IN ('D', 'C') AND fiscal_period_key BETWEEN 1 AND 48
), charges AS (
    SELECT company_code, gl_account, fiscal_period_key + age AS period,
           (amount_local::DECIMAL(28,2) * 100)::HUGEINT AS cents,
           ((cents * age + 18) // 36 - (cents * (age - 1) + 18) // 36) * 0.01 AS charge
    FROM lines SEMI JOIN dim_cost_center USING (cost_center_key), range(1, 37) AS ages(age)
    WHERE fs_line_item = 'PPE' AND debit_credit = 'D' AND amount_local > 0
), gains AS (
    SELECT company_code, gl_account, unnest([fiscal_period_key, fiscal_period_key + 1]) AS period,
           unnest([gain, -gain]) AS change
    FROM {{fx_revaluation}}
), movements AS (
    SELECT company_code, gl_account, fiscal_period_key, 'posted' AS kind,
           if(debit_credit = 'D', amount_local, -amount_local) AS amount
    FROM lines
    UNION ALL SELECT company_code, '650000', period, 'depreciation', charge FROM charges
    UNION ALL SELECT company_code, gl_account, period, 'depreciation', -charge FROM charges
    UNION ALL SELECT company_code, gl_account, period, 'revaluation', change FROM gains
    UNION ALL SELECT company_code, '720000', period, 'revaluation', -change FROM gains
), periods AS (
    SELECT company_code, gl_account, fiscal_period_key,
           coalesce(sum(amount) FILTER (kind = 'posted'), 0)::DECIMAL(28,2) AS posted,
           coalesce(sum(amount) FILTER (kind = 'depreciation'), 0)::DECIMAL(28,2) AS depreciation,
           coalesce(sum(amount) FILTER (kind = 'revaluation'), 0)::DECIMAL(28,2) AS revaluation
    FROM movements WHERE fiscal_period_key <= 48 GROUP BY ALL
)
SELECT *, (sum(posted + depreciation + revaluation)
           OVER (PARTITION BY company_code, gl_account ORDER BY fiscal_period_key))::DECIMAL(28,2) AS closing_balance
FROM periods
WHERE posted <> 0 OR depreciation <> 0 OR revaluation <> 0
