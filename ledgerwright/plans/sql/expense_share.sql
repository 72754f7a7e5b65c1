WITH shares AS (
    SELECT fs_line_item, sum(amount) AS part, sum(sum(amount)) OVER () AS whole
    FROM {{expense_by_category}}
    GROUP BY fs_line_item
)
SELECT fs_line_item, part::DECIMAL(28,2) AS amount,
       -- Whole numbers keep the rounding exact.
       (sign(part) * sign(whole) * 0.1
        * ((abs(part) * 200000 + abs(whole) * 100)::HUGEINT // nullif(abs(whole) * 200, 0)::HUGEINT)
       )::DECIMAL(28,1) AS share_pct
FROM shares
