WITH verdicts AS (
    SELECT document_id, revision,
           CASE WHEN company_code_key IS NULL THEN 'company_code'
                WHEN cost_center_key IS NULL THEN 'cost_center'
                WHEN profit_center_key IS NULL THEN 'profit_center'
                WHEN doc_type_key IS NULL THEN 'doc_type'
                WHEN (year(posting_date) BETWEEN 2022 AND 2025) IS NOT TRUE THEN 'period'
                WHEN debit_account IS NULL OR credit_account IS NULL THEN 'account'
                WHEN (isfinite(base_amount) AND base_amount >= 0) IS NOT TRUE THEN 'amount'
                WHEN (isfinite(usd_rate) AND usd_rate BETWEEN 0.000001 AND 100000
                      AND (currency = 'EUR' OR isfinite(fx_rate) AND fx_rate BETWEEN 0.000001 AND 100000)
                     ) IS NOT TRUE THEN 'rate'
           END AS reason
    FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
    JOIN {{resolve_dimension_keys}} USING (document_id)
    JOIN {{determine_accounts}} USING (document_id)
)
SELECT document_id, revision, reason IS NULL AS accepted, reason
FROM verdicts
