WITH lines AS (
    SELECT DISTINCT document_number, line_item, fiscal_period_key,
           (amount_usd::DECIMAL(28,2) * 100)::HUGEINT AS usd_cents,
           (amount_local::DECIMAL(28,2) * 100)::HUGEINT AS local_cents
    FROM fact_gl_posting
    WHERE fiscal_period_key BETWEEN 1 AND 48 AND amount_local >= 100 AND amount_usd IS NOT NULL
), rates AS (
    SELECT document_number, line_item, fiscal_period_key,
           (sign(usd_cents) * ((abs(usd_cents) * 2000000 + local_cents) // (2 * local_cents)) * 0.000001)::DECIMAL(24,6) AS implied_rate
    FROM lines
), medians AS (
    SELECT fiscal_period_key, list_sort(list(implied_rate))[(count(*) + 1) // 2] AS median_rate
    FROM rates
    GROUP BY fiscal_period_key
)
SELECT *
FROM rates
JOIN medians USING (fiscal_period_key)
WHERE abs(implied_rate - median_rate) > 0.05 * abs(median_rate)
