WITH RECURSIVE rules AS (
    SELECT DISTINCT sender.cost_center AS source, receiver.cost_center AS target
    FROM allocation_rules
    JOIN dim_cost_center AS sender ON sender.cost_center_key = sender_key
    JOIN dim_cost_center AS receiver ON receiver.cost_center_key = receiver_key
    WHERE weight > 0 AND sender_key <> receiver_key
), reach AS (
    SELECT source, target FROM rules
    UNION
    SELECT reach.source, rules.target FROM reach JOIN rules ON rules.source = reach.target
)
SELECT there.source AS cost_center, min(back.source) AS loop_code, count(back.source) AS loop_size,
       count(back.source) = count(*) AS closed
FROM reach AS there
LEFT JOIN reach AS back ON back.source = there.target AND back.target = there.source
GROUP BY there.source
HAVING loop_size > 0
