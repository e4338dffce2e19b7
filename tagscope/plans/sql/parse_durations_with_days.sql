-- Whole-text ISO 8601 durations with days and fractional seconds; anything else is null.
WITH el AS (
  SELECT r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS video_id,
         u.it.contentDetails.duration AS d
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
), ok AS (
  SELECT *, regexp_full_match(coalesce(d, ''), 'P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?')
            AND d <> 'P' AND NOT ends_with(d, 'T') AS valid
  FROM el
)
SELECT response_id, item_pos, video_id, d AS duration_iso,
  CASE WHEN valid THEN
      coalesce(try_cast(nullif(regexp_extract(d, '^P(?:([0-9]+)D)?', 1), '') AS DOUBLE), 0) * 86400
    + coalesce(try_cast(nullif(regexp_extract(d, 'T([0-9]+)H', 1), '') AS DOUBLE), 0) * 3600
    + coalesce(try_cast(nullif(regexp_extract(d, 'T(?:[0-9]+H)?([0-9]+)M', 1), '') AS DOUBLE), 0) * 60
    + coalesce(try_cast(nullif(regexp_extract(d, 'T(?:[0-9]+H)?(?:[0-9]+M)?([0-9]+(?:\.[0-9]+)?)S', 1), '') AS DOUBLE), 0)
  END AS duration
FROM ok
