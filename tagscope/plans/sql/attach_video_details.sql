-- Every hit with its video's current record.
WITH rec AS (
  SELECT r.response_id, r.source_file, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS id,
         u.it.snippet.title AS title, u.it.snippet.tags AS tags, u.it.contentDetails.duration AS duration_iso,
         u.it.statistics.viewCount AS view_text,
         try_cast(u.it.statistics.viewCount AS BIGINT) AS view_count,
         try_cast(u.it.statistics.likeCount AS BIGINT) AS like_count,
         try_cast(u.it.statistics.dislikeCount AS BIGINT) AS dislike_count,
         try_cast(u.it.statistics.favoriteCount AS BIGINT) AS favorite_count,
         try_cast(u.it.statistics.commentCount AS BIGINT) AS comment_count
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
  WHERE u.it.id IS NOT NULL
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, coalesce(view_count, -1),
           coalesce(like_count, -1), coalesce(dislike_count, -1), coalesce(favorite_count, -1),
           coalesce(comment_count, -1), response_id, item_pos) AS rn
    FROM rec) WHERE rn = 1
), hits AS (
  SELECT p.page_id, CAST(u.pos - 1 AS INTEGER) AS hit_pos, u.h.id.videoId AS video_id
  FROM search_pages p, unnest(p.items) WITH ORDINALITY AS u(h, pos)
)
SELECT h.page_id, h.hit_pos, h.video_id, c.response_id, c.title, c.duration_iso, c.view_text AS view_count
FROM hits h LEFT JOIN cur c ON h.video_id = c.id
