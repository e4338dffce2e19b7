-- The hit table the stream builds: one row per hit of each distinct page.
WITH hits AS (
  SELECT p.page_id, p.keyword, CAST(u.pos - 1 AS INTEGER) AS hit_pos, u.h.id.kind AS kind, u.h.id.videoId AS video_id
  FROM (SELECT DISTINCT ON (page_id) * FROM search_pages ORDER BY page_id) p, unnest(p.items) WITH ORDINALITY AS u(h, pos)
)
SELECT page_id, keyword, hit_pos, kind, video_id FROM hits
