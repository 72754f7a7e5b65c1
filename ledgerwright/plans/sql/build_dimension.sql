SELECT * REPLACE (row_number() OVER (ORDER BY cost_center) AS cost_center_key)
FROM dim_cost_center
