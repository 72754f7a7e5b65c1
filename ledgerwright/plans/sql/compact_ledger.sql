SELECT fiscal_period_key, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_lines,
       coalesce(sum(amount_local * (copies - 1)), 0)::DECIMAL(28,2) AS removed_amount
FROM (SELECT *, count(*) AS copies FROM fact_gl_posting GROUP BY ALL)
GROUP BY ALL
