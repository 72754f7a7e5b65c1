WITH lines AS (
    SELECT DISTINCT *, if(debit_credit = 'D', amount_local, -amount_local) AS signed,
           nullif(translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS match_reference
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE debit_credit IN ('D', 'C') AND fs_line_item IN ('Group Receivables', 'Group Payables')
)
SELECT match_reference,
       coalesce(sum(signed) FILTER (fs_line_item = 'Group Receivables'), 0)::DECIMAL(28,2) AS receivable,
       coalesce(sum(-signed) FILTER (fs_line_item = 'Group Payables'), 0)::DECIMAL(28,2) AS payable,
       (receivable - payable)::DECIMAL(28,2) AS difference,
       count(DISTINCT company_code_key) AS companies,
       CASE WHEN match_reference IS NULL THEN 'unreferenced'
            WHEN count(DISTINCT fs_line_item) < 2 THEN 'one_sided'
            WHEN difference = 0 THEN 'matched'
            ELSE 'different' END AS status
FROM lines
GROUP BY match_reference
