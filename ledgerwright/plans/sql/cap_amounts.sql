-- Going through text takes a double at its shortest decimal form.
SELECT document_id,
       CASE WHEN isfinite(base_amount) AND base_amount >= 0
            THEN round(least(base_amount, 5000000)::VARCHAR::DECIMAL(38,25), 2)
       END::DECIMAL(18,2) AS capped_amount,
       coalesce(isfinite(base_amount) AND base_amount > 5000000, false) AS was_capped
FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
