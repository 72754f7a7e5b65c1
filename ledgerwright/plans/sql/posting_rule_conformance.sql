WITH lines AS (
    SELECT *,
           CASE category
               WHEN 'AR' THEN if(debit_credit = 'D', fs_line_item = 'Receivables', account_type = 'Revenue')
               WHEN 'AP' THEN if(debit_credit = 'D', account_type = 'Expense', fs_line_item = 'Payables')
               WHEN 'Asset' THEN if(debit_credit = 'D', fs_line_item = 'PPE', fs_line_item = 'Cash')
               ELSE if(debit_credit = 'D', account_type IN ('Expense', 'Asset'), account_type IN ('Revenue', 'Liability'))
           END IS NOT TRUE AS off_rule
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    JOIN dim_document_type USING (doc_type_key)
    WHERE debit_credit IN ('D', 'C')
)
SELECT doc_type, debit_credit, count(*) AS lines, count(*) FILTER (off_rule) AS off_rule_lines,
       coalesce(sum(amount_local) FILTER (off_rule), 0)::DECIMAL(28,2) AS off_rule_amount
FROM lines
GROUP BY ALL
