WITH ft AS (SELECT unnest({{filtered_tokens}}) AS token FROM labelled_comments WHERE content IS NOT NULL),
toks AS (SELECT DISTINCT token FROM ft),
{{token_buckets}}
SELECT bucket::INTEGER AS bucket, count(*) AS n_tokens, list_sort(list(token)) AS tokens
FROM bucketed GROUP BY bucket HAVING count(*) >= 2
