WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS full_lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(word) - 1)) AS start,
           unnest([array_to_string(word[n:n + 2], ' ') FOR n IN range(1, len(word) - 1)]) AS run
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         unnest([start, start + 1, start + 2]) AS covered(place)
    GROUP BY ALL
)
SELECT doc_id,
       len(word) AS n_words,
       length(coalesce(array_to_string(word, ''), '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(full_lines) - len(list_distinct(full_lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       len(word) < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * len(word) AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
