WITH messages AS (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
    FROM journal_messages
), headers AS (
    SELECT message_id, body, body ->> 'document_number' AS document_number, company_code_key,
           CASE WHEN regexp_full_match(body ->> 'posting_date', '\d{4}-\d\d-\d\d')
                THEN try_cast(body ->> 'posting_date' AS DATE) END AS posting_date,
           body ->> 'header_text' AS header_text
    FROM messages
    LEFT JOIN dim_company_code ON company_code = (body ->> 'company_code')
), lines AS (
    SELECT message_id, line_item, gl_account_key,
           line ->> 'cost_center' AS cost_center, line ->> 'debit_credit' AS debit_credit,
           CASE WHEN regexp_full_match(line ->> 'amount', '\d{1,16}\.\d\d')
                THEN (line ->> 'amount')::DECIMAL(18,2) END AS amount_local
    FROM (SELECT message_id, unnest(body -> '$.lines[*]') AS line,
                 generate_subscripts(body -> '$.lines[*]', 1)::INTEGER AS line_item
          FROM messages)
    LEFT JOIN dim_gl_account ON gl_account = (line ->> 'gl_account')
), line_checks AS (
    SELECT message_id,
           bool_and((gl_account_key IS NOT NULL AND debit_credit IN ('D', 'C') AND amount_local >= 0) IS TRUE) AS all_good,
           sum(if(debit_credit = 'D', amount_local, -amount_local)) AS variance
    FROM lines
    GROUP BY ALL
), verdicts AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN document_number IS NULL OR company_code_key IS NULL OR posting_date IS NULL THEN 'header'
                WHEN all_good IS NOT TRUE THEN 'line'
                WHEN variance <> 0 THEN 'unbalanced'
                ELSE 'loaded' END AS status
    FROM headers
    LEFT JOIN line_checks USING (message_id)
)
SELECT message_id, line_item, status, document_number, company_code_key, gl_account_key,
       cost_center, posting_date, debit_credit, amount_local, header_text
FROM verdicts
JOIN lines USING (message_id)
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT message_id, 0 AS line_item, status FROM verdicts WHERE status <> 'loaded'
