-- Each document's tokens and its score under the unigram model. The empty token ends a text.
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row, doc_id,
         coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
tokens AS (
  SELECT row, doc_id, held_out,
         unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
  FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS running, count(*) AS different FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT running FROM totals) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5)::DOUBLE
                 / (SELECT running + 0.5 * (different + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
