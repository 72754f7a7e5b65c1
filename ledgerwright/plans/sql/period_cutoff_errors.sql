SELECT DISTINCT document_number, line_item, posting_date, fiscal_period_key,
       CASE WHEN year(posting_date) BETWEEN 2022 AND 2025
            THEN (year(posting_date) - 2022) * 12 + month(posting_date) END AS date_period_key,
       amount_local,
       CASE WHEN posting_date IS NULL THEN 'no_date'
            WHEN date_period_key IS NULL THEN 'outside_calendar'
            WHEN (fiscal_period_key BETWEEN 1 AND 48) IS NOT TRUE THEN 'unknown_period'
            WHEN fiscal_period_key > date_period_key THEN 'booked_later'
            WHEN fiscal_period_key < date_period_key THEN 'booked_earlier' END AS fault
FROM fact_gl_posting
WHERE fault IS NOT NULL
