-- One row per tag position; untagged elements keep one row with null tag_pos and tag.
WITH el AS (
  SELECT r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
)
SELECT e.response_id, e.item_pos, e.it.id AS video_id, CAST(t.pos - 1 AS INTEGER) AS tag_pos, t.tag
FROM el e LEFT JOIN LATERAL (SELECT * FROM unnest(e.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
