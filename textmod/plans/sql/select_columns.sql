SELECT content, label FROM labelled_comments
