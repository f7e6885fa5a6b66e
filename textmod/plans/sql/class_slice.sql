WITH {{corpus}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY comment_id) - 1 AS position FROM corpus)
SELECT label, position, comment_id, content FROM ranked WHERE position >= 500 AND position < 2000
