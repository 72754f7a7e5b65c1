WITH lines AS (
    SELECT DISTINCT document_number, line_item, gl_account, amount_local
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE amount_local > 0
), medians AS (
    SELECT gl_account, list_sort(list(amount_local))[(count(*) + 1) // 2] AS median_amount
    FROM lines
    GROUP BY gl_account
    HAVING count(*) >= 30
), spreads AS (
    SELECT gl_account, median_amount,
           list_sort(list(abs(amount_local - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18,2) AS median_deviation
    FROM lines
    JOIN medians USING (gl_account)
    GROUP BY gl_account, median_amount
)
SELECT *
FROM lines
JOIN spreads USING (gl_account)
WHERE median_deviation > 0 AND amount_local - median_amount > 50 * median_deviation::DECIMAL(28,2)
