WITH texts AS (
  SELECT DISTINCT ON (comment_id) 0 AS side, content FROM labelled_comments WHERE content IS NOT NULL
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (comment_id) 1 AS side, content FROM comment_feed WHERE content IS NOT NULL)
), counts AS (
  SELECT token, count(*) FILTER (side = 0) AS corpus_count, count(*) FILTER (side = 1) AS feed_count
  FROM (SELECT side, unnest({{filtered_tokens}}) AS token FROM texts) WHERE token <> '' GROUP BY token
), shares AS (
  SELECT *, corpus_count / sum(corpus_count) OVER () AS p, feed_count / sum(feed_count) OVER () AS q FROM counts
)
SELECT token, corpus_count, feed_count,
       (CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
FROM shares
