WITH entries AS (
    SELECT *, entered_at > lag(entered_at) OVER (PARTITION BY created_by ORDER BY entered_at)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM fact_gl_posting
    WHERE created_by IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY created_by ORDER BY entered_at) AS session_no
    FROM entries
)
SELECT created_by, min(entered_at) AS session_start, max(entered_at) AS session_end, count(*) AS lines,
       coalesce(sum(amount_local) FILTER (debit_credit = 'D'), 0)::DECIMAL(28,2) AS debit_total
FROM numbered
GROUP BY created_by, session_no
