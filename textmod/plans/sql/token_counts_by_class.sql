WITH {{corpus}},
ft AS (SELECT comment_id, label, unnest({{filtered_tokens}}) AS token FROM corpus),
counts AS (
  SELECT label, token, count(DISTINCT comment_id) AS documents, count(*) AS occurrences
  FROM ft WHERE token <> '' GROUP BY label, token
)
SELECT label, rank::INTEGER AS rank, token, documents, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY documents DESC, occurrences DESC, token) AS rank FROM counts
) WHERE rank <= 100
