WITH lines AS (
    SELECT *, if(debit_credit = 'C', amount_local, -amount_local) AS net,
           entered_at >= TIMESTAMP '2022-01-06' + to_months(fiscal_period_key::INTEGER) AS is_late
    FROM fact_gl_posting
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE debit_credit IN ('D', 'C') AND account_type IN ('Revenue', 'Expense')
      AND fiscal_period_key BETWEEN 1 AND 48
)
SELECT company_code, fiscal_period_key,
       coalesce(sum(net) FILTER (NOT is_late), 0)::DECIMAL(28,2) AS net_at_close,
       coalesce(sum(net) FILTER (is_late), 0)::DECIMAL(28,2) AS late_net,
       coalesce(sum(net), 0)::DECIMAL(28,2) AS final_net,
       count(DISTINCT document_number) FILTER (is_late) AS late_documents
FROM lines
GROUP BY ALL
