-- The page reads the built lines in place of the given ledger.
WITH fact_gl_posting AS {{build_postings}}
SELECT * FROM {{financial_overview_page}}
