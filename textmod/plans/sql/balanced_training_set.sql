WITH {{corpus}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY comment_id) - 1 AS p FROM corpus),
k AS (
  SELECT least(count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1)) AS k FROM corpus
)
SELECT comment_id, content, label FROM ranked, k WHERE label IN (0, 1) AND p < k.k
