SELECT comment_id, content, label FROM labelled_comments WHERE label = 1
