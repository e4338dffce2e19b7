-- Every landed response as it is.
SELECT response_id, page_id, keyword, requested_id, source_file, fetched_at, landed_at, items FROM video_responses
