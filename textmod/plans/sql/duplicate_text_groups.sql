WITH c AS (
  SELECT DISTINCT ON (comment_id) comment_id, content, label FROM labelled_comments WHERE content IS NOT NULL
)
SELECT {{normalized}} AS normalized_text, count(*) AS n_comments,
       count(*) FILTER (WHERE label = 0) AS n_label_0,
       count(*) FILTER (WHERE label = 1) AS n_label_1,
       count(*) FILTER (WHERE label IS NULL) AS n_label_null
FROM c GROUP BY 1 HAVING count(*) >= 2
