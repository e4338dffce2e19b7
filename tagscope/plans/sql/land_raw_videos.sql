-- Hits of the 'python' pages with the smallest response for that page and video.
WITH hits AS (
  SELECT p.page_id, CAST(u.pos - 1 AS INTEGER) AS hit_pos, u.h.id.videoId AS video_id
  FROM search_pages p, unnest(p.items) WITH ORDINALITY AS u(h, pos)
  WHERE p.keyword = 'python'
), ans AS (
  SELECT page_id, requested_id, min(response_id) AS response_id FROM video_responses
  WHERE page_id IS NOT NULL GROUP BY page_id, requested_id
)
SELECT h.page_id, h.hit_pos, h.video_id, a.response_id
FROM hits h LEFT JOIN ans a ON a.page_id = h.page_id AND a.requested_id = h.video_id
