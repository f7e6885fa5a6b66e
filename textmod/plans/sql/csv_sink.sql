SELECT comment_id, content AS Content, label AS Label FROM labelled_comments
