WITH latest AS (
    SELECT DISTINCT ON (cost_center) *
    FROM cost_center_changes
    WHERE change_type IN ('U', 'D')
    ORDER BY cost_center, changed_at DESC, change_id DESC
)
SELECT cost_center,
       coalesce(cost_center_key,
                coalesce(max(cost_center_key) OVER (), 0)
                + row_number() OVER (PARTITION BY cost_center_key ORDER BY cost_center)) AS cost_center_key,
       if(change_type = 'U', latest.cost_center_name, known.cost_center_name) AS cost_center_name,
       if(change_type = 'U', latest.department, known.department) AS department,
       if(change_type = 'U', latest.responsible_person, known.responsible_person) AS responsible_person,
       if(change_type = 'U', latest.hierarchy_area, known.hierarchy_area) AS hierarchy_area,
       CASE WHEN known.cost_center_key IS NULL THEN 'inserted'
            WHEN change_type = 'U' THEN 'updated'
            WHEN change_type = 'D' THEN 'closed'
            ELSE 'kept' END AS outcome
FROM dim_cost_center AS known
FULL JOIN latest USING (cost_center)
WHERE known.cost_center_key IS NOT NULL OR change_type = 'U'
