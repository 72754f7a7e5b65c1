WITH lines AS (
    SELECT posting_date, document_number, amount_local, center.department AS original,
           coalesce((SELECT [change.department] FROM cost_center_changes AS change
                     WHERE change.cost_center = center.cost_center AND change_type = 'U'
                       AND changed_at::DATE <= posting_date
                     ORDER BY changed_at DESC, change_id DESC LIMIT 1),
                    [center.department])[1] AS department
    FROM fact_gl_posting
    JOIN dim_cost_center AS center USING (cost_center_key)
    WHERE debit_credit = 'D' AND posting_date IS NOT NULL
)
SELECT year(posting_date)::INTEGER AS posting_year, department,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS total_spend,
       count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local) FILTER (department IS DISTINCT FROM original), 0)::DECIMAL(28,2) AS moved_spend
FROM lines
GROUP BY ALL
