WITH lines AS (
    SELECT company_code, gl_account, sub.currency, partner_key, fiscal_period_key AS booked,
           nullif(translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS item,
           if(item IS NULL, document_number || '/' || line_item, NULL) AS lone_line,
           if(debit_credit = 'D', 1, -1) AS sign, amount_original, amount_local
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    JOIN (SELECT DISTINCT * FROM subledger_lines) AS sub USING (document_number, line_item)
    JOIN dim_company_code USING (company_code_key)
    JOIN dim_gl_account USING (gl_account_key)
    WHERE debit_credit IN ('D', 'C') AND fiscal_period_key BETWEEN 1 AND 48 AND sub.currency <> 'EUR'
), items AS (
    SELECT company_code, gl_account, currency, partner_key, item, lone_line, fiscal_period_key,
           sum(sign * amount_original) AS original, coalesce(sum(sign * amount_local), 0) AS local
    FROM lines JOIN range(1, 49) AS periods(fiscal_period_key) ON booked <= fiscal_period_key
    GROUP BY ALL
), rates AS (
    SELECT currency, fiscal_period_key, arg_max(rate, (rate_date, rate_id)) AS closing_rate
    FROM closing_rates JOIN {{fiscal_calendar}} ON rate_date <= period_end_date
    WHERE rate > 0
    GROUP BY ALL
)
SELECT company_code, gl_account, currency, fiscal_period_key, count(*) AS items,
       sum(original)::DECIMAL(28,2) AS open_original, sum(local)::DECIMAL(28,2) AS book_value, closing_rate,
       sum(round(original * closing_rate, 2))::DECIMAL(28,2) AS revalued,
       (revalued - book_value)::DECIMAL(28,2) AS gain
FROM items LEFT JOIN rates USING (currency, fiscal_period_key)
WHERE original <> 0
GROUP BY company_code, gl_account, currency, fiscal_period_key, closing_rate
