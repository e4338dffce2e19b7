-- For each tag, the ten tags that most share its videos.
WITH pairs AS (
  SELECT DISTINCT u.it.id AS id, t.tag
  FROM video_responses r, unnest(r.items) AS u(it), unnest(u.it.snippet.tags) AS t(tag)
  WHERE u.it.id IS NOT NULL AND t.tag IS NOT NULL
), sizes AS (SELECT tag, count(*) AS n FROM pairs GROUP BY tag),
both_tags AS (
  SELECT a.tag, b.tag AS related_tag, count(*) AS n_both
  FROM pairs a JOIN pairs b ON a.id = b.id AND a.tag <> b.tag GROUP BY ALL
), scored AS (
  SELECT p.*, n_both::DOUBLE / (x.n + y.n - n_both) AS similarity
  FROM both_tags p JOIN sizes x ON x.tag = p.tag JOIN sizes y ON y.tag = p.related_tag
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, n_both DESC, related_tag) AS INTEGER) AS rank,
       related_tag, n_both, similarity
FROM scored QUALIFY rank <= 10
