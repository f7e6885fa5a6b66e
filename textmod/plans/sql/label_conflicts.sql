WITH {{corpus}}
SELECT content, count(*) FILTER (WHERE label = 0) AS n_label_0, count(*) FILTER (WHERE label = 1) AS n_label_1
FROM corpus GROUP BY content
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
