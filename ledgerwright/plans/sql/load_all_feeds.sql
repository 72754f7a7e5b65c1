WITH lines AS MATERIALIZED (
    SELECT 1 AS precedence, 'source' AS feed, * FROM {{build_postings}}
    UNION ALL BY NAME
    SELECT 2 AS precedence, 'message' AS feed, message.*, cost_center_key,
           if(year(posting_date) BETWEEN 2022 AND 2025, (year(posting_date) - 2022) * 12 + month(posting_date), NULL)
               AS fiscal_period_key
    FROM {{ingest_journal_messages}} AS message LEFT JOIN dim_cost_center USING (cost_center)
    WHERE status = 'loaded'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY document_number)
    UNION ALL BY NAME
    SELECT 3 AS precedence, 'extract' AS feed, * FROM {{parts/extract_lines}}
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY document_number, line_item ORDER BY file_id DESC, line_no DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT 4 AS precedence, 'ledger' AS feed, * FROM fact_gl_posting
), versions AS (
    SELECT precedence, document_number,
           count(amount_local) FILTER (debit_credit IN ('D', 'C')) = count(*)
           AND count(DISTINCT debit_credit) = 2
           AND sum(if(debit_credit = 'D', amount_local, -amount_local)) = 0 AS is_sound
    FROM lines GROUP BY ALL
), outcomes AS (
    SELECT precedence, document_number,
           CASE WHEN NOT is_sound THEN 'faulty'
                WHEN row_number() OVER (PARTITION BY document_number, is_sound ORDER BY precedence) = 1 THEN 'loaded'
                ELSE 'superseded' END AS outcome
    FROM versions
)
SELECT feed, document_number, line_item, outcome, company_code_key, gl_account_key, cost_center_key,
       fiscal_period_key, posting_date, debit_credit, amount_local
FROM lines JOIN outcomes USING (precedence, document_number)
