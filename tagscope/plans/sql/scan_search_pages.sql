-- Every landed page as it is.
SELECT page_id, keyword, page_no, page_token, next_page_token, total_results, fetched_at, landed_at, items FROM search_pages
