-- Tag rows crossed with topics; topic-less elements keep their tag rows once.
WITH el AS (
  SELECT r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
), tg AS (
  SELECT e.response_id, e.item_pos, e.it.id AS video_id, CAST(t.pos - 1 AS INTEGER) AS tag_pos, t.tag,
         e.it.topicDetails.topicCategories AS topics
  FROM el e LEFT JOIN LATERAL (SELECT * FROM unnest(e.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
)
SELECT g.response_id, g.item_pos, g.video_id, g.tag_pos, g.tag, p.topic
FROM tg g LEFT JOIN LATERAL (SELECT * FROM unnest(g.topics) AS w(topic)) p ON true
