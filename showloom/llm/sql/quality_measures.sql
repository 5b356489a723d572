-- Each document's words, their characters and symbols, its repeated lines and its repeated words.
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
windows AS (
  SELECT row, start, count(*) OVER (PARTITION BY row, words[start:start + 4]) AS copies
  FROM (SELECT row, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
),
repeated AS (
  SELECT row, count(DISTINCT place) AS words
  FROM (SELECT row, unnest(range(start, start + 5)) AS place FROM windows WHERE copies > 1)
  GROUP BY row
),
lines AS (
  SELECT row, count(*) - count(DISTINCT line) AS duplicates
  FROM (SELECT row, unnest(string_split(text, chr(10))) AS line FROM texts)
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  GROUP BY row
)
SELECT doc_id,
       len(texts.words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated.words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (row) LEFT JOIN lines USING (row)
