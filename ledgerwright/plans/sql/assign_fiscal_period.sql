SELECT document_id, document.posting_date, fiscal_period_key
FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1) AS document
LEFT JOIN {{fiscal_calendar}} ON document.posting_date BETWEEN period_start_date AND period_end_date
