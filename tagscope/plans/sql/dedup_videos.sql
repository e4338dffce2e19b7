-- One current record per video id: smallest source_file, counters (null as -1), response_id.
WITH rec AS (
  SELECT r.response_id, r.source_file, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS id,
         u.it.snippet.title AS title, u.it.snippet.tags AS tags, u.it.contentDetails.duration AS duration_iso,
         try_cast(u.it.statistics.viewCount AS BIGINT) AS view_count,
         try_cast(u.it.statistics.likeCount AS BIGINT) AS like_count,
         try_cast(u.it.statistics.dislikeCount AS BIGINT) AS dislike_count,
         try_cast(u.it.statistics.favoriteCount AS BIGINT) AS favorite_count,
         try_cast(u.it.statistics.commentCount AS BIGINT) AS comment_count
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
  WHERE u.it.id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY id) AS n_records
  FROM rec
  WINDOW w AS (PARTITION BY id ORDER BY source_file, coalesce(view_count, -1), coalesce(like_count, -1),
               coalesce(dislike_count, -1), coalesce(favorite_count, -1), coalesce(comment_count, -1),
               response_id, item_pos)
)
SELECT id, response_id, n_records, title, tags, duration_iso, view_count, like_count, dislike_count,
       favorite_count, comment_count
FROM ranked WHERE rn = 1
