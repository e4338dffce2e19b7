-- One row per (element, tag position, topic) with typed durations and counters.
WITH el AS (
  SELECT r.source_file, u.it
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
), tg AS (
  SELECT e.*, CAST(t.pos - 1 AS INTEGER) AS tag_pos, t.tag
  FROM el e LEFT JOIN LATERAL (SELECT * FROM unnest(e.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
), tp AS (
  SELECT g.*, p.topic FROM tg g LEFT JOIN LATERAL (SELECT * FROM unnest(g.it.topicDetails.topicCategories) AS w(topic)) p ON true
), d AS (
  SELECT *, it.contentDetails.duration AS iso,
    CASE WHEN starts_with(it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 1), '') AS BIGINT), 0) END AS h,
    CASE WHEN starts_with(it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 2), '') AS BIGINT), 0) END AS m,
    CASE WHEN starts_with(it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 3), '') AS BIGINT), 0) END AS s
  FROM tp
)
SELECT it.id AS id, it.snippet.title AS title, iso AS duration_iso, source_file, tag_pos,
       coalesce(tag, 'unknown-marker') AS tag, topic, h AS hours, m AS minutes, s AS seconds,
       h * 3600 + m * 60 + s AS duration,
       try_cast(it.statistics.viewCount AS BIGINT) AS view_count,
       try_cast(it.statistics.likeCount AS BIGINT) AS like_count,
       try_cast(it.statistics.dislikeCount AS BIGINT) AS dislike_count,
       try_cast(it.statistics.favoriteCount AS BIGINT) AS favorite_count,
       try_cast(it.statistics.commentCount AS BIGINT) AS comment_count
FROM d
