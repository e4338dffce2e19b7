-- Validity of every requested metric and whether its report is written.
WITH last AS (
  SELECT report_id, arg_max(metric_name, position) AS last_metric FROM metric_requests GROUP BY report_id
), v AS (
  SELECT m.report_id, coalesce(m.report_name, l.last_metric) AS report_name, m.metric_name, m.position,
         m.metric_name IN ('videos_per_tag', 'tag_with_most_videos', 'tag_with_least_videos',
                           'avg_video_duration_per_tag', 'most_video_time_tag', 'least_video_time_tag',
                           'engagement_per_tag', 'videos_per_category', 'category_with_most_videos',
                           'category_with_least_videos', 'avg_video_duration_per_category',
                           'most_video_time_category', 'least_video_time_category') AS valid
  FROM metric_requests m LEFT JOIN last l USING (report_id)
)
SELECT report_id, report_name, metric_name, position, valid, bool_and(valid) OVER (PARTITION BY report_id) AS written
FROM v
