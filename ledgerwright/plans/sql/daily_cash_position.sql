WITH lines AS (
    SELECT company_code, posting_date AS cash_date, debit_credit, amount_local
    FROM fact_gl_posting
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE fs_line_item = 'Cash' AND debit_credit IN ('D', 'C') AND year(posting_date) BETWEEN 2022 AND 2025
), days AS (
    SELECT company_code,
           unnest(generate_series(min(cash_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS cash_date
    FROM lines
    GROUP BY company_code
), balances AS (
    SELECT company_code, cash_date,
           coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS inflow,
           coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS outflow,
           sum(inflow - outflow) OVER (PARTITION BY company_code ORDER BY cash_date)::DECIMAL(28,2) AS balance
    FROM days
    LEFT JOIN lines USING (company_code, cash_date)
    GROUP BY company_code, cash_date
)
SELECT *, min(balance) OVER (PARTITION BY company_code ORDER BY cash_date ROWS 29 PRECEDING) AS low_30_days
FROM balances
