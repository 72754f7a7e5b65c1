WITH lines AS (
    SELECT year, document_number, company_code_key, account_type, fs_line_item,
           fs_line_item IN ('Group Receivables', 'Group Payables') AS is_group_line,
           coalesce(if(debit_credit = 'D', amount_local, -amount_local), 0) AS amount,
           nullif(translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS item
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    JOIN range(2022, 2026) AS years(year) ON fiscal_period_key BETWEEN 1 AND (year - 2021) * 12
    WHERE debit_credit IN ('D', 'C')
), agreed AS (
    SELECT year, item, true AS agrees FROM lines WHERE is_group_line GROUP BY year, item
    HAVING count(DISTINCT fs_line_item) = 2 AND count(DISTINCT company_code_key) > 1 AND sum(amount) = 0
), verdicts AS (
    SELECT year, document_number, count(agrees) = count(*) AS is_eliminated
    FROM lines LEFT JOIN agreed USING (year, item) WHERE is_group_line GROUP BY ALL
), figures AS (
    SELECT year::VARCHAR AS fiscal_year, account_type, fs_line_item,
           sum(amount)::DECIMAL(28,2) AS combined,
           coalesce(sum(amount) FILTER (is_eliminated), 0)::DECIMAL(28,2) AS eliminated,
           coalesce(sum(amount) FILTER (NOT is_eliminated), 0)::DECIMAL(28,2) AS unmatched,
           (combined - eliminated)::DECIMAL(28,2) AS consolidated
    FROM lines LEFT JOIN verdicts USING (year, document_number)
    GROUP BY year, account_type, fs_line_item
)
SELECT *, (consolidated - lag(consolidated, 1, 0)
           OVER (PARTITION BY account_type, fs_line_item ORDER BY fiscal_year))::DECIMAL(28,2) AS year_change
FROM figures
