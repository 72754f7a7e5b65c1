SELECT translate(trim(reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS match_reference,
       count(*) AS lines
FROM fact_gl_posting
WHERE match_reference <> ''
GROUP BY match_reference
QUALIFY lines >= 0.002 * sum(lines) OVER ()
