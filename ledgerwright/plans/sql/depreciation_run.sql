WITH schedules AS (
    SELECT cost_center, fiscal_period_key AS bought, (amount_local::DECIMAL(28,2) * 100)::HUGEINT AS cents,
           unnest(range(1, 37)) AS age
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN dim_gl_account USING (gl_account_key)
    JOIN dim_cost_center USING (cost_center_key)
    WHERE fs_line_item = 'PPE' AND debit_credit = 'D' AND amount_local > 0
      AND fiscal_period_key BETWEEN 1 AND 48
)
SELECT cost_center, bought + age AS fiscal_period_key, count(*) AS assets,
       (sum((cents * age + 18) // 36 - (cents * (age - 1) + 18) // 36) * 0.01)::DECIMAL(28,2) AS charge,
       (sum(cents - (cents * age + 18) // 36) * 0.01)::DECIMAL(28,2) AS book_value
FROM schedules
WHERE bought + age <= 48
GROUP BY ALL
