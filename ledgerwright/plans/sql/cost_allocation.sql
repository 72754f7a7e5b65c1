WITH RECURSIVE shares AS (
    SELECT sender_key, receiver_key, weight / sum(weight) OVER (PARTITION BY sender_key) AS share
    FROM allocation_rules
    WHERE weight > 0 AND sender_key <> receiver_key
      AND sender_key IN (SELECT cost_center_key FROM dim_cost_center)
      AND receiver_key IN (SELECT cost_center_key FROM dim_cost_center)
), direct AS (
    SELECT cost_center_key, sum(amount_local) AS amount
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE account_type = 'Expense' AND debit_credit = 'D' AND amount_local > 0
    GROUP BY ALL
), held (cycles_done, cost_center_key, cost) AS (
    SELECT 0, cost_center_key, amount::DOUBLE FROM direct
    UNION ALL
    SELECT cycles_done + 1, coalesce(receiver_key, cost_center_key), sum(cost * coalesce(share, 1))
    FROM held
    LEFT JOIN shares ON sender_key = cost_center_key
    WHERE cycles_done < 20
    GROUP BY ALL
)
SELECT cost_center, cost_center_key IN (SELECT sender_key FROM shares) AS is_sender,
       coalesce(amount, 0)::DECIMAL(28,2) AS direct_cost, coalesce(cost, 0) AS final_cost
FROM dim_cost_center
LEFT JOIN direct USING (cost_center_key)
LEFT JOIN (FROM held WHERE cycles_done = 20) USING (cost_center_key)
