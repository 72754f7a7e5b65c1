WITH months AS (
    SELECT n AS fiscal_period_key, (DATE '2022-01-01' + to_months(n::INTEGER - 1))::DATE AS first_day
    FROM range(1, 49) AS numbers (n)
), current_documents AS (
    FROM source_documents QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revision DESC) = 1
)
SELECT fiscal_period_key,
       year(first_day)::VARCHAR AS fiscal_year,
       printf('%03d', month(first_day)) AS fiscal_period,
       first_day AS posting_date,
       year(first_day)::INTEGER AS calendar_year,
       month(first_day)::INTEGER AS calendar_month,
       quarter(first_day)::INTEGER AS calendar_quarter,
       monthname(first_day) AS month_name,
       first_day AS period_start_date,
       last_day(first_day) AS period_end_date,
       (SELECT count(*) FROM current_documents AS document
        WHERE document.posting_date BETWEEN first_day AND last_day(first_day)) AS documents
FROM months
