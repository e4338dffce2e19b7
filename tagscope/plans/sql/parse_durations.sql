-- Leading P[T[nH][nM][nS]] match: parts default to 0; no leading P gives nulls.
WITH el AS (
  SELECT r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS video_id,
         u.it.contentDetails.duration AS d
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
), p AS (
  SELECT *,
    CASE WHEN starts_with(d, 'P') THEN coalesce(try_cast(nullif(regexp_extract(d, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 1), '') AS BIGINT), 0) END AS h,
    CASE WHEN starts_with(d, 'P') THEN coalesce(try_cast(nullif(regexp_extract(d, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 2), '') AS BIGINT), 0) END AS m,
    CASE WHEN starts_with(d, 'P') THEN coalesce(try_cast(nullif(regexp_extract(d, '^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?', 3), '') AS BIGINT), 0) END AS s
  FROM el
)
SELECT response_id, item_pos, video_id, d AS duration_iso, h AS hours, m AS minutes, s AS seconds,
       h * 3600 + m * 60 + s AS duration
FROM p
