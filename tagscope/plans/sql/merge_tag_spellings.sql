-- Every spelling of a tag with the spelling that the most videos carry.
WITH pairs AS (
  SELECT DISTINCT u.it.id AS id, t.tag, trim(regexp_replace(lower(t.tag), '[ \t\r\n]+', ' ', 'g'), ' ') AS key
  FROM video_responses r, unnest(r.items) AS u(it), unnest(u.it.snippet.tags) AS t(tag)
  WHERE u.it.id IS NOT NULL AND t.tag IS NOT NULL
), spellings AS (SELECT key, tag, count(*) AS n_videos FROM pairs GROUP BY ALL),
merged AS (SELECT key, count(DISTINCT id) AS n_videos_merged FROM pairs GROUP BY key)
SELECT tag, first_value(tag) OVER (PARTITION BY key ORDER BY n_videos DESC, tag) AS main_tag, n_videos, n_videos_merged
FROM spellings JOIN merged USING (key)
