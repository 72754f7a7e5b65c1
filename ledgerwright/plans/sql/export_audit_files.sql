SELECT company_code, fiscal_year, count(*) AS lines, count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total,
       coalesce(sum(amount_local) FILTER (debit_credit = 'C'), 0)::DECIMAL(28,2) AS credit_total,
       count(*) - count(document_header_text) AS null_texts,
       coalesce(sum(length(document_header_text)), 0)::BIGINT AS text_chars
FROM (SELECT DISTINCT * FROM fact_gl_posting)
LEFT JOIN dim_company_code USING (company_code_key)
LEFT JOIN {{fiscal_calendar}} USING (fiscal_period_key)
GROUP BY ALL
