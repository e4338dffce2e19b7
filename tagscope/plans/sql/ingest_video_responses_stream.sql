-- The cleaned tag table the stream builds from distinct responses.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM video_responses ORDER BY response_id),
el AS (
  SELECT r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it
  FROM r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
)
SELECT e.response_id, e.item_pos, e.it.id AS video_id,
       CASE WHEN t.tag IS NOT NULL THEN CAST(t.pos - 1 AS INTEGER) END AS tag_pos,
       coalesce(t.tag, 'unknown-marker') AS tag,
       CASE WHEN starts_with(e.it.contentDetails.duration, 'P') THEN
            coalesce(try_cast(nullif(regexp_extract(e.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 1), '') AS BIGINT), 0) * 3600
          + coalesce(try_cast(nullif(regexp_extract(e.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 2), '') AS BIGINT), 0) * 60
          + coalesce(try_cast(nullif(regexp_extract(e.it.contentDetails.duration, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 3), '') AS BIGINT), 0)
       END AS duration,
       try_cast(e.it.statistics.viewCount AS BIGINT) AS view_count
FROM el e LEFT JOIN LATERAL (SELECT * FROM unnest(e.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
