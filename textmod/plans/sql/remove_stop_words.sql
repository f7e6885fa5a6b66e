WITH c AS (
  SELECT DISTINCT ON (comment_id) comment_id, content FROM labelled_comments WHERE content IS NOT NULL
)
SELECT comment_id, {{filtered_tokens}} AS filtered_tokens FROM c
