WITH lines AS (
    SELECT document_number, company_code, fiscal_year, account_type, fs_line_item,
           (debit_credit = 'D') = (amount_local > 0) AS is_debit,
           (abs(amount_local)::DECIMAL(28,2) * 100)::HUGEINT AS cents
    FROM fact_gl_posting
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    JOIN {{fiscal_calendar}} USING (fiscal_period_key)
    WHERE debit_credit IN ('D', 'C') AND amount_local <> 0
), cash AS (
    SELECT document_number, company_code, fiscal_year, is_debit AS is_receipt, sum(cents) AS cash
    FROM lines WHERE fs_line_item = 'Cash' GROUP BY ALL
), wholes AS (
    SELECT document_number, greatest(sum(cents) FILTER (is_debit), sum(cents) FILTER (NOT is_debit)) AS whole
    FROM lines GROUP BY ALL
), purposes AS (
    SELECT *, sum(cents) OVER (PARTITION BY document_number, is_receipt
                               ORDER BY account_type NULLS FIRST, fs_line_item NULLS FIRST) AS so_far
    FROM (SELECT document_number, NOT is_debit AS is_receipt, account_type, fs_line_item, sum(cents) AS cents
          FROM lines GROUP BY ALL)
), shares AS (
    SELECT company_code, fiscal_year, is_receipt, account_type, fs_line_item,
           cash * so_far // whole - cash * (so_far - cents) // whole AS cents
    FROM cash JOIN purposes USING (document_number, is_receipt) JOIN wholes USING (document_number)
), flows AS (
    FROM shares
    UNION ALL SELECT company_code, fiscal_year, is_receipt, NULL, 'Unexplained', cash FROM cash
    UNION ALL SELECT company_code, fiscal_year, is_receipt, NULL, 'Unexplained', -cents FROM shares
)
SELECT company_code, fiscal_year, account_type, fs_line_item,
       (coalesce(sum(cents) FILTER (is_receipt), 0) * 0.01)::DECIMAL(28,2) AS received,
       (coalesce(sum(cents) FILTER (NOT is_receipt), 0) * 0.01)::DECIMAL(28,2) AS paid,
       (received - paid)::DECIMAL(28,2) AS net_flow
FROM flows
GROUP BY company_code, fiscal_year, account_type, fs_line_item
HAVING received <> 0 OR paid <> 0
