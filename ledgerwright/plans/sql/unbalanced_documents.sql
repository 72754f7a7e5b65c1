SELECT document_number, count(*) AS lines,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debits,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credits,
       (debits - credits)::DECIMAL(28,2) AS variance,
       CASE WHEN count(amount_local) FILTER (debit_credit IN ('D', 'C')) < lines THEN 'bad_line'
            WHEN count(DISTINCT debit_credit) < 2 THEN 'one_sided'
            WHEN variance <> 0 THEN 'unbalanced' END AS fault
FROM (SELECT DISTINCT * FROM fact_gl_posting)
GROUP BY document_number
HAVING fault IS NOT NULL
