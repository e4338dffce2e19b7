-- TF-IDF of word 1- and 2-grams with each distinct (id, tag) as a document.
WITH docs AS (
  SELECT DISTINCT u.it.id AS id, t.tag
  FROM video_responses r, unnest(r.items) AS u(it), unnest(u.it.snippet.tags) AS t(tag)
  WHERE u.it.id IS NOT NULL AND t.tag IS NOT NULL
), runs AS (
  SELECT id, tag, list_filter(regexp_extract_all(lower(tag), '[\p{L}\p{N}_]+'), lambda x: length(x) >= 2) AS w FROM docs
), terms AS (
  SELECT id, tag, x.term FROM runs,
    unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS x(term)
), tf AS (
  SELECT id, tag, term, count(*) AS tf FROM terms GROUP BY id, tag, term
), df AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), raw AS (
  SELECT tf.id, tf.tag, tf.term,
         tf.tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + df.df)) + 1) AS raw
  FROM tf JOIN df USING (term)
)
SELECT id, tag, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, tag)) AS weight FROM raw
