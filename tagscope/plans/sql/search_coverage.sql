-- Missing result pages and the state of the found videos for each keyword.
WITH missing AS (
  SELECT keyword, count(DISTINCT next_page_token) AS n FROM search_pages p
  WHERE next_page_token IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM search_pages q WHERE q.keyword = p.keyword AND q.page_token = p.next_page_token)
  GROUP BY keyword
), hits AS (
  SELECT DISTINCT p.keyword, u.h.id.videoId AS id FROM search_pages p, unnest(p.items) AS u(h) WHERE u.h.id.videoId IS NOT NULL
), held AS (
  SELECT DISTINCT u.it.id AS id FROM video_responses r, unnest(r.items) AS u(it)
), states AS (
  SELECT keyword, CASE WHEN id IN (SELECT id FROM held WHERE id IS NOT NULL) THEN 2
                       WHEN id IN (SELECT requested_id FROM video_responses WHERE requested_id IS NOT NULL) THEN 1 ELSE 0 END AS state
  FROM hits
), videos AS (
  SELECT keyword, count(*) AS n, count(*) FILTER (state = 2) AS d, count(*) FILTER (state = 1) AS a, count(*) FILTER (state = 0) AS q
  FROM states GROUP BY keyword
)
SELECT keyword, count(*) AS n_pages, coalesce(any_value(m.n), 0) AS n_missing_pages,
       CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS n_hits, coalesce(any_value(v.n), 0) AS n_videos,
       coalesce(any_value(d), 0) AS n_detailed, coalesce(any_value(a), 0) AS n_unanswered, coalesce(any_value(q), 0) AS n_unrequested
FROM search_pages LEFT JOIN missing m USING (keyword) LEFT JOIN videos v USING (keyword) GROUP BY keyword
