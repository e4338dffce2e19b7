-- The chosen columns of every stage row.
SELECT response_id, requested_id FROM video_responses
