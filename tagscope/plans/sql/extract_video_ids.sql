-- One row per search hit.
WITH hits AS (
  SELECT p.page_id, p.keyword, CAST(u.pos - 1 AS INTEGER) AS hit_pos, u.h.id.kind AS kind, u.h.id.videoId AS video_id
  FROM search_pages p, unnest(p.items) WITH ORDINALITY AS u(h, pos)
)
SELECT page_id, hit_pos, kind, video_id FROM hits
