-- Keyword searches: substring of lower-cased title or a tag, by views, capped to whole pages.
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
), req AS (
  SELECT request_id, lower(keyword) AS needle,
         least(coalesce(max_results, 100), coalesce(max_per_request, 25)) AS p,
         coalesce(max_results, 100) AS cap
  FROM search_requests WHERE keyword IS NOT NULL
), matched AS (
  SELECT q.request_id, q.p, q.cap, c.id, c.view_count, c.tags
  FROM req q JOIN cur c
    ON contains(lower(coalesce(c.title, '')), q.needle)
    OR list_bool_or(list_transform(coalesce(c.tags, []), lambda t: contains(lower(t), q.needle)))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY view_count DESC NULLS LAST, id) AS rank
  FROM matched
), kept AS (
  SELECT * FROM ranked WHERE rank <= CAST(ceil(cap / p) AS BIGINT) * p
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // p + 1 AS INTEGER) AS page_no, id AS video_id FROM kept
