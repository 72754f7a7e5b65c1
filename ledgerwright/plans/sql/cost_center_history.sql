WITH events AS (
    SELECT cost_center, NULL::TIMESTAMP AS valid_from,
           [cost_center_name, department, responsible_person, hierarchy_area] AS state
    FROM dim_cost_center
    UNION ALL
    SELECT cost_center, changed_at,
           if(change_type = 'U', [cost_center_name, department, responsible_person, hierarchy_area], NULL)
    FROM cost_center_changes
    WHERE change_type IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY cost_center, changed_at ORDER BY change_id DESC) = 1
), turning_points AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cost_center ORDER BY valid_from NULLS FIRST)
)
SELECT cost_center, (count(state) OVER timeline)::INTEGER AS version_no,
       state[1] AS cost_center_name, state[2] AS department,
       state[3] AS responsible_person, state[4] AS hierarchy_area,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM turning_points
WINDOW timeline AS (PARTITION BY cost_center ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
