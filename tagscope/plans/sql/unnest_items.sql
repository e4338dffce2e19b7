-- One row per element of items; null or empty items give none.
SELECT r.response_id, r.source_file, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS video_id
FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
