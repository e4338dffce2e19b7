-- The landed JSON reads back as the responses that were written.
SELECT response_id, page_id, keyword, requested_id, source_file, fetched_at, landed_at, items FROM video_responses
