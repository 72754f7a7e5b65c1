WITH lines AS (
    SELECT fiscal_period_key, coalesce(amount_local, 0) AS amount, debit_credit = 'C' AS is_credit,
           account_type = 'Revenue' AS is_revenue, company_code IS NULL AS is_orphan
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    LEFT JOIN dim_company_code USING (company_code_key)
    WHERE debit_credit IN ('D', 'C') AND account_type IN ('Revenue', 'Expense')
)
SELECT fiscal_period_key, (fiscal_period_key BETWEEN 1 AND 48) IS TRUE AS in_calendar,
       sum(if(is_credit, amount, 0))::DECIMAL(28,2) AS all_credits,
       sum(if(is_credit AND NOT is_revenue, amount, 0))::DECIMAL(28,2) AS expense_credits,
       sum(if(is_credit AND is_revenue AND is_orphan, amount, 0))::DECIMAL(28,2) AS orphan_revenue,
       (all_credits - expense_credits - orphan_revenue)::DECIMAL(28,2) AS company_revenue,
       sum(if(NOT is_credit, amount, 0))::DECIMAL(28,2) AS all_debits,
       sum(if(NOT is_credit AND is_revenue, amount, 0))::DECIMAL(28,2) AS revenue_debits,
       sum(if(NOT is_credit AND NOT is_revenue AND is_orphan, amount, 0))::DECIMAL(28,2) AS orphan_expenses,
       (all_debits - revenue_debits - orphan_expenses)::DECIMAL(28,2) AS company_expenses
FROM lines
GROUP BY fiscal_period_key
