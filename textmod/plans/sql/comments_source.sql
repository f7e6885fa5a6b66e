SELECT DISTINCT ON (comment_id) comment_id, content AS Content FROM comment_feed WHERE content IS NOT NULL
