WITH ranked AS (
    SELECT cost_center, total_spend, row_number() OVER ranking AS place,
           sum(total_spend) OVER ranking AS cumulative, sum(total_spend) OVER () AS overall
    FROM {{cost_center_spend}}
    WHERE total_spend > 0
    WINDOW ranking AS (ORDER BY total_spend DESC, cost_center)
)
SELECT cost_center, total_spend, place, cumulative / overall AS cumulative_share,
       CASE WHEN cumulative - total_spend < overall * 0.8 THEN 'A'
            WHEN cumulative - total_spend < overall * 0.95 THEN 'B'
            ELSE 'C' END AS spend_class
FROM ranked
