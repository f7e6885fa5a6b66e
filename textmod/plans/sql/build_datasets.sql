WITH {{corpus}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY comment_id) - 1 AS p FROM corpus),
member AS (
  SELECT 'test' AS dataset, comment_id, label FROM ranked WHERE p < 500
  UNION ALL SELECT 'train_1', comment_id, label FROM ranked WHERE p >= 500 AND p < 2000
  UNION ALL SELECT 'train_2', comment_id, label FROM ranked WHERE p >= 500
)
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY md5('shuffle:42:' || comment_id::VARCHAR), comment_id) - 1 AS position,
       comment_id, label
FROM member
