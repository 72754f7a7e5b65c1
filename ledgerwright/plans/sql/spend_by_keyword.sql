WITH runs AS (
    SELECT *, unnest(regexp_extract_all(nfc_normalize(document_header_text), '\pL{3,}')) AS letters
    FROM fact_gl_posting
    JOIN dim_gl_account USING (gl_account_key)
    WHERE account_type = 'Expense' AND debit_credit = 'D'
), mentions AS (
    -- lower() maps letter by letter; Unicode's full mapping differs for dotted I and final sigma.
    SELECT DISTINCT document_number, line_item, amount_local,
           lower(regexp_replace(replace(letters, 'İ', 'i' || chr(775)), 'Σ$', 'ς')) AS word
    FROM runs
)
SELECT word, count(*) AS lines, count(DISTINCT document_number) AS documents,
       coalesce(sum(amount_local), 0)::DECIMAL(28,2) AS amount
FROM mentions
GROUP BY ALL
