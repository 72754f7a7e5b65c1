SELECT document_number, line_item, posting_date, debit_credit, amount_local
FROM fact_gl_posting
