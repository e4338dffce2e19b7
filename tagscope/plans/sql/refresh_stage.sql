-- The stage after the refresh holds exactly the new rows.
SELECT response_id, page_id, keyword, requested_id, source_file, fetched_at, landed_at FROM video_responses
