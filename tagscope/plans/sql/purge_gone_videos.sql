-- Videos that were missed after they were last seen, or never seen.
WITH seen AS (
  SELECT u.it.id AS id, max(r.fetched_at) AS last_seen, count(*) AS n
  FROM video_responses r, unnest(r.items) AS u(it) WHERE u.it.id IS NOT NULL GROUP BY u.it.id
), hits AS (SELECT u.h.id.videoId AS id, count(*) AS n FROM search_pages p, unnest(p.items) AS u(h) GROUP BY ALL)
SELECT r.requested_id AS video_id, min(r.fetched_at) AS gone_since, coalesce(any_value(s.n), 0) AS n_records, coalesce(any_value(h.n), 0) AS n_hits
FROM video_responses r LEFT JOIN seen s ON s.id = r.requested_id LEFT JOIN hits h ON h.id = r.requested_id
WHERE len(r.items) = 0 AND r.requested_id IS NOT NULL AND (s.last_seen IS NULL OR r.fetched_at > s.last_seen)
GROUP BY r.requested_id
