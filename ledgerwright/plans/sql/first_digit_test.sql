WITH debits AS (
    SELECT created_by, regexp_extract(amount_local::VARCHAR, '[1-9]')::INTEGER AS first_digit,
           unnest(range(1, 10))::INTEGER AS digit
    FROM (SELECT DISTINCT * FROM fact_gl_posting)
    WHERE debit_credit = 'D' AND amount_local > 0
)
SELECT created_by, digit, count(*) FILTER (first_digit = digit) AS lines,
       lines / count(*) AS observed_share, log10(1 + 1 / digit) AS expected_share,
       avg(abs(observed_share - expected_share)) OVER (PARTITION BY created_by) AS mean_deviation
FROM debits
GROUP BY created_by, digit
