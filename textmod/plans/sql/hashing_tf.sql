WITH c AS (
  SELECT DISTINCT ON (comment_id) comment_id, content FROM labelled_comments WHERE content IS NOT NULL
),
ft AS (SELECT comment_id, unnest({{filtered_tokens}}) AS token FROM c),
toks AS (SELECT DISTINCT token FROM ft),
{{token_buckets}}
SELECT comment_id, bucket::INTEGER AS bucket, count(*)::DOUBLE AS tf
FROM ft JOIN bucketed USING (token) GROUP BY 1, 2
