WITH {{corpus}}
SELECT row_number() OVER (ORDER BY md5('shuffle:42:' || comment_id::VARCHAR), comment_id) - 1 AS position,
       comment_id, content, label
FROM corpus
