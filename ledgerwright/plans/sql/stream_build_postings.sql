SELECT * FROM {{build_postings}}
