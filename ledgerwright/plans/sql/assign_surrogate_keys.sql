SELECT cost_center, cost_center_key AS present_key,
       row_number() OVER (ORDER BY cost_center) AS cost_center_key
FROM dim_cost_center
