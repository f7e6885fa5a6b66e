WITH {{corpus}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY comment_id) - 1 AS position FROM corpus)
SELECT comment_id, content, label FROM ranked WHERE label IN (0, 1) AND position < 500
