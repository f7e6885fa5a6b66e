WITH c AS (SELECT DISTINCT ON (comment_id) comment_id, content, label FROM labelled_comments),
t AS (SELECT label, content, CASE WHEN content IS NOT NULL THEN {{tokens}} END AS tokens FROM c)
SELECT label,
       count(*) AS rows,
       count(*) FILTER (WHERE content IS NULL) AS null_content,
       count(*) FILTER (WHERE content IS NOT NULL AND regexp_matches(content, '^[ \t\n\f\r\xA0]*$')) AS blank_content,
       avg(len(tokens)) AS avg_tokens,
       max(len(tokens))::BIGINT AS max_tokens,
       count(*) FILTER (WHERE list_contains(tokens, '')) AS empty_token_rows
FROM t GROUP BY label
