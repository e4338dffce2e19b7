-- avg_video_duration_per_tag: distinct videos (non-null item ids) and their tags, current record per id.
WITH rec AS (
  SELECT r.response_id, r.source_file, r.keyword, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS id,
         u.it.snippet.title AS title, u.it.snippet.tags AS tags,
         CASE WHEN starts_with(u.it.contentDetails.duration, 'P') THEN
              coalesce(try_cast(nullif(regexp_extract(u.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 1), '') AS BIGINT), 0) * 3600
            + coalesce(try_cast(nullif(regexp_extract(u.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 2), '') AS BIGINT), 0) * 60
            + coalesce(try_cast(nullif(regexp_extract(u.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 3), '') AS BIGINT), 0)
         END AS duration,
         try_cast(u.it.statistics.viewCount AS BIGINT) AS view_count,
         try_cast(u.it.statistics.likeCount AS BIGINT) AS like_count,
         try_cast(u.it.statistics.dislikeCount AS BIGINT) AS dislike_count,
         try_cast(u.it.statistics.favoriteCount AS BIGINT) AS favorite_count,
         try_cast(u.it.statistics.commentCount AS BIGINT) AS comment_count
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
  WHERE u.it.id IS NOT NULL
), vt AS (
  SELECT DISTINCT rec.id, coalesce(t.tag, 'unknown-marker') AS tag
  FROM rec LEFT JOIN LATERAL (SELECT * FROM unnest(rec.tags) AS v(tag)) t ON true
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, coalesce(view_count, -1),
           coalesce(like_count, -1), coalesce(dislike_count, -1), coalesce(favorite_count, -1),
           coalesce(comment_count, -1), response_id, item_pos) AS rn
    FROM rec) WHERE rn = 1
), facts AS (
  SELECT vt.id, vt.tag, cur.duration, cur.view_count, cur.like_count, cur.dislike_count,
         cur.favorite_count, cur.comment_count
  FROM vt JOIN cur USING (id)
)
SELECT tag, avg(duration) AS duration FROM facts GROUP BY tag ORDER BY duration DESC NULLS LAST, tag
