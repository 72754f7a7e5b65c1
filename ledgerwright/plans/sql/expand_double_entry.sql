SELECT document_number, line_item, debit_credit, gl_account_key, amount_local
FROM {{build_postings}}
