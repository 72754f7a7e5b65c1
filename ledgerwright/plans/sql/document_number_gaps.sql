WITH numbers AS (
    SELECT DISTINCT try_cast(document_number AS BIGINT) AS number
    FROM fact_gl_posting
    WHERE regexp_full_match(document_number, '[0-9]{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS gap_start, number - 1 AS gap_end,
       number - gap_start AS missing
FROM numbers
QUALIFY missing > 0
