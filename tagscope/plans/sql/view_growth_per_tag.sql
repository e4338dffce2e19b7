-- Views that each tag's videos gained between their first and their last reading.
WITH el AS (
  SELECT r.fetched_at, u.it.id AS id, u.it.snippet.tags AS tags, u.it.statistics.viewCount AS views
  FROM video_responses r, unnest(r.items) AS u(it) WHERE u.it.id IS NOT NULL
), readings AS (
  SELECT id, fetched_at, max(CAST(views AS BIGINT)) AS views FROM el WHERE regexp_full_match(views, '[0-9]{1,18}') GROUP BY ALL
), gains AS (
  SELECT id, arg_max(views, fetched_at) - arg_min(views, fetched_at) AS gain,
         (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS days
  FROM readings GROUP BY id HAVING count(*) > 1
), pairs AS (
  SELECT DISTINCT el.id, coalesce(t.tag, 'unknown-marker') AS tag
  FROM el LEFT JOIN LATERAL (SELECT * FROM unnest(el.tags) AS v(tag)) t ON true
)
SELECT tag AS tags, count(*) AS n_videos, CAST(sum(gain) AS BIGINT) AS views_gained, sum(gain) / sum(days) AS views_per_day
FROM pairs JOIN gains USING (id) GROUP BY tag
