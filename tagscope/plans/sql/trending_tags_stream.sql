-- The ten tags of each week whose share of the week's videos grew most.
WITH el AS (
  SELECT DISTINCT CAST(date_trunc('week', r.fetched_at) AS DATE) AS week_start, u.it.id AS id, u.it.snippet.tags AS tags
  FROM video_responses r, unnest(r.items) AS u(it) WHERE u.it.id IS NOT NULL
), weeks AS (SELECT week_start, count(DISTINCT id) AS n FROM el GROUP BY week_start),
counts AS (
  SELECT week_start, t.tag, count(DISTINCT id) AS n FROM el, unnest(el.tags) AS t(tag) WHERE t.tag IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT c.week_start, c.tag, c.n AS n_videos, c.n / w.n AS share, c.n / w.n - coalesce(p.n, 0) / b.n AS rise,
         c.n * b.n - coalesce(p.n, 0) * w.n AS gain
  FROM counts c JOIN weeks w USING (week_start) JOIN weeks b ON b.week_start = c.week_start - 7
  LEFT JOIN counts p ON p.week_start = c.week_start - 7 AND p.tag = c.tag
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag) AS INTEGER) AS rank, tag, n_videos, share, rise
FROM scored WHERE gain > 0 QUALIFY rank <= 10
