-- First failing check per distinct response, else ok.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM video_responses ORDER BY response_id)
SELECT response_id,
  CASE
    WHEN items IS NULL THEN 'null_items'
    WHEN len(items) = 0 THEN 'empty_items'
    WHEN list_bool_or(list_transform(items, lambda x: x.id IS NULL OR x.id <> requested_id)) THEN 'bad_id'
    WHEN list_bool_or(list_transform(items, lambda x: x.contentDetails.duration IS NULL
                                       OR NOT starts_with(x.contentDetails.duration, 'P'))) THEN 'bad_duration'
    WHEN list_bool_or(list_transform(items, lambda x:
           (x.statistics.viewCount IS NOT NULL AND NOT regexp_full_match(x.statistics.viewCount, '[0-9]+'))
        OR (x.statistics.likeCount IS NOT NULL AND NOT regexp_full_match(x.statistics.likeCount, '[0-9]+'))
        OR (x.statistics.dislikeCount IS NOT NULL AND NOT regexp_full_match(x.statistics.dislikeCount, '[0-9]+'))
        OR (x.statistics.favoriteCount IS NOT NULL AND NOT regexp_full_match(x.statistics.favoriteCount, '[0-9]+'))
        OR (x.statistics.commentCount IS NOT NULL AND NOT regexp_full_match(x.statistics.commentCount, '[0-9]+')))) THEN 'bad_counter'
    ELSE 'ok'
  END AS status
FROM r
