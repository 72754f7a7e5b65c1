WITH lines AS (
    SELECT *, unnest([1, 2]) AS line_item, unnest(['D', 'C']) AS debit_credit,
           unnest([debit_account, credit_account]) AS gl_account
    FROM {{validate_source_documents}}
    JOIN {{determine_accounts}} USING (document_id)
    JOIN (SELECT DISTINCT * FROM source_documents) USING (document_id, revision)
    WHERE accepted
)
SELECT printf('%010d', document_id) AS document_number, line_item,
       company_code_key, gl_account_key, cost_center_key, profit_center_key,
       (year(posting_date) - 2022) * 12 + month(posting_date) AS fiscal_period_key,
       doc_type_key, posting_date, amount_local, amount_usd, debit_credit,
       tax_code, reference, document_header_text, created_by
FROM lines
JOIN {{resolve_dimension_keys}} USING (document_id)
JOIN {{convert_currency}} USING (document_id)
JOIN dim_gl_account USING (gl_account)
