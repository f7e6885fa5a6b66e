WITH {{corpus}},
s AS (SELECT {{normalized}} AS normalized_text, {{split}} AS side FROM corpus)
SELECT normalized_text, count(*) FILTER (WHERE side = 'train') AS train_rows,
       count(*) FILTER (WHERE side = 'test') AS test_rows
FROM s GROUP BY normalized_text
HAVING count(*) FILTER (WHERE side = 'train') > 0 AND count(*) FILTER (WHERE side = 'test') > 0
