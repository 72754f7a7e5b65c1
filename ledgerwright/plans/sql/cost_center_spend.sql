SELECT cost_center, cost_center_name, department, hierarchy_area,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS total_spend,
       count(DISTINCT document_number) AS documents
FROM fact_gl_posting
JOIN dim_cost_center USING (cost_center_key)
WHERE debit_credit = 'D'
GROUP BY ALL
ORDER BY total_spend DESC, cost_center
