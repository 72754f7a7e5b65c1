WITH rates AS (
    SELECT document_id,
           CASE WHEN currency = 'EUR' THEN 1
                WHEN isfinite(fx_rate) AND fx_rate BETWEEN 0.000001 AND 100000
                THEN round(fx_rate::VARCHAR::DECIMAL(38,25), 6)
           END::DECIMAL(19,6) AS to_home,
           CASE WHEN isfinite(usd_rate) AND usd_rate BETWEEN 0.000001 AND 100000
                THEN round(usd_rate::VARCHAR::DECIMAL(38,25), 6)
           END::DECIMAL(19,6) AS to_usd
    FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
    LEFT JOIN dim_company_code USING (company_code)
)
SELECT document_id, capped_amount,
       round(capped_amount * to_home, 2)::DECIMAL(18,2) AS amount_local,
       round(capped_amount * to_usd, 2)::DECIMAL(18,2) AS amount_usd
FROM {{cap_amounts}}
JOIN rates USING (document_id)
