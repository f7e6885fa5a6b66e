SELECT DISTINCT ON (comment_id) comment_id, content, label FROM labelled_comments
