-- drop_domain_terms: tag rows split on single spaces, words reduced to lower-case ASCII letters.
WITH tr AS (
  SELECT DISTINCT u.it.id AS id,
         CASE WHEN t.tag IS NOT NULL THEN CAST(t.pos - 1 AS INTEGER) END AS tag_pos,
         coalesce(t.tag, 'unknown-marker') AS tag
  FROM video_responses r, unnest(r.items) AS u(it)
  LEFT JOIN LATERAL (SELECT * FROM unnest(u.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
  WHERE u.it.id IS NOT NULL
), words AS (
  SELECT tr.id, tr.tag_pos, tr.tag, CAST(w.pos - 1 AS INTEGER) AS token_pos, w.word,
         lower(regexp_replace(w.word, '[^A-Za-z]', '', 'g')) AS token
  FROM tr, unnest(string_split(tr.tag, ' ')) WITH ORDINALITY AS w(word, pos)
), stops AS (
  SELECT DISTINCT lower(trim(word)) AS token FROM stop_words
)
SELECT id, tag_pos, token_pos, token FROM words WHERE token <> '' AND token <> 'python' AND token NOT IN (SELECT token FROM stops WHERE token IS NOT NULL)
