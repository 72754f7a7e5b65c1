WITH documents AS (
    SELECT *, (isfinite(fx_rate) AND fx_rate BETWEEN 0.000001 AND 100000) IS TRUE AS is_donor
    FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
    JOIN dim_company_code USING (company_code)
    WHERE currency <> 'EUR' AND posting_date IS NOT NULL
)
SELECT lacking.document_id, lacking.currency, donor.document_id AS donor_id, donor.fx_rate AS proposed_rate,
       (lacking.posting_date - donor.posting_date)::INTEGER AS age_days
FROM (FROM documents WHERE NOT is_donor) AS lacking
LEFT JOIN (FROM documents WHERE is_donor) AS donor
       ON donor.currency = lacking.currency AND donor.posting_date <= lacking.posting_date
QUALIFY row_number() OVER (PARTITION BY lacking.document_id
                           ORDER BY donor.posting_date DESC, donor.document_id DESC) = 1
