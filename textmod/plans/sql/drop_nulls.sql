SELECT comment_id, content, label FROM labelled_comments WHERE content IS NOT NULL AND label IS NOT NULL
