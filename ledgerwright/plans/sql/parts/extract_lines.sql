WITH files AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS texts FROM posting_extracts
), lines AS (
    SELECT file_id, line_no, names,
           [if(lower(trim(field, ' ')) IN ('', 'nan'), NULL, trim(field, ' ')) FOR field IN string_split(text, '|')] AS fields
    FROM (SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1)::INTEGER AS line_no,
                 [lower(trim(name, ' ')) FOR name IN string_split(texts[1], '|')] AS names
          FROM files)
    WHERE line_no > 1 AND text <> ''
), written AS (
    SELECT file_id, line_no, len(fields) = len(names) AS has_all_fields,
           fields[list_position(names, 'document_number')] AS document_number,
           fields[list_position(names, 'line_item')] AS line_item,
           fields[list_position(names, 'company_code_key')] AS company_code_key,
           fields[list_position(names, 'gl_account_key')] AS gl_account_key,
           fields[list_position(names, 'cost_center_key')] AS cost_center_key,
           fields[list_position(names, 'profit_center_key')] AS profit_center_key,
           fields[list_position(names, 'fiscal_period_key')] AS fiscal_period_key,
           fields[list_position(names, 'doc_type_key')] AS doc_type_key,
           fields[list_position(names, 'posting_date')] AS posting_date,
           fields[list_position(names, 'amount_local')] AS amount_local,
           fields[list_position(names, 'amount_usd')] AS amount_usd,
           fields[list_position(names, 'debit_credit')] AS debit_credit,
           fields[list_position(names, 'tax_code')] AS tax_code,
           fields[list_position(names, 'reference')] AS reference,
           fields[list_position(names, 'document_header_text')] AS document_header_text,
           fields[list_position(names, 'created_by')] AS created_by
    FROM lines
), judged AS MATERIALIZED (
    SELECT *,
           CASE WHEN NOT has_all_fields THEN 'field_count'
                WHEN NOT list_bool_and(
                    [regexp_full_match(key, '-?\d+') AND try_cast(key AS BIGINT) IS NOT NULL
                     FOR key IN [company_code_key, gl_account_key, cost_center_key, profit_center_key, fiscal_period_key, doc_type_key]
                     IF key IS NOT NULL]
                    || [regexp_full_match(amount, '-?\d{1,16}(\.\d\d?)?') FOR amount IN [amount_local, amount_usd]]
                    || [line_item IS NULL OR regexp_full_match(line_item, '-?\d+') AND try_cast(line_item AS INTEGER) IS NOT NULL,
                        posting_date IS NULL OR regexp_full_match(posting_date, '\d{4}-\d\d-\d\d') AND try_cast(posting_date AS DATE) IS NOT NULL]
                ) THEN 'bad_value'
                WHEN document_number IS NULL OR line_item IS NULL THEN 'no_key'
                ELSE 'loaded' END AS status
    FROM written
)
SELECT file_id, line_no, status, document_number, line_item::INTEGER AS line_item,
       COLUMNS('_key$')::BIGINT, posting_date::DATE AS posting_date, COLUMNS('^amount_')::DECIMAL(18,2),
       debit_credit, tax_code, reference, document_header_text, created_by
FROM judged
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM judged WHERE status <> 'loaded'
