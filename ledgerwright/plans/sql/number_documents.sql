SELECT DISTINCT document_id, printf('%010d', document_id) AS document_number
FROM source_documents
