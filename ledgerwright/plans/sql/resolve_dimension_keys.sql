SELECT document_id, company_code_key, cost_center_key, profit_center_key, doc_type_key, currency, category
FROM (FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1)
LEFT JOIN dim_company_code USING (company_code)
LEFT JOIN dim_cost_center USING (cost_center)
LEFT JOIN dim_profit_center USING (profit_center)
LEFT JOIN dim_document_type USING (doc_type)
