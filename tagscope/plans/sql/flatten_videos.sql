-- One row per element with every leaf field as a column named by its path.
SELECT r.response_id, r.source_file, CAST(u.pos - 1 AS INTEGER) AS item_pos,
       u.it.kind AS kind, u.it.id AS id,
       u.it.snippet.publishedAt AS snippet_publishedAt, u.it.snippet.channelId AS snippet_channelId,
       u.it.snippet.title AS snippet_title, u.it.snippet.description AS snippet_description,
       u.it.snippet.channelTitle AS snippet_channelTitle, u.it.snippet.tags AS snippet_tags,
       u.it.snippet.categoryId AS snippet_categoryId,
       u.it.snippet.defaultAudioLanguage AS snippet_defaultAudioLanguage,
       u.it.contentDetails.duration AS contentDetails_duration,
       u.it.contentDetails.definition AS contentDetails_definition,
       u.it.contentDetails.caption AS contentDetails_caption,
       u.it.statistics.viewCount AS statistics_viewCount, u.it.statistics.likeCount AS statistics_likeCount,
       u.it.statistics.dislikeCount AS statistics_dislikeCount,
       u.it.statistics.favoriteCount AS statistics_favoriteCount,
       u.it.statistics.commentCount AS statistics_commentCount,
       u.it.topicDetails.topicCategories AS topicDetails_topicCategories
FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
