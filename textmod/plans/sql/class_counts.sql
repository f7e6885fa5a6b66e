SELECT label, count(DISTINCT comment_id) AS n
FROM labelled_comments WHERE label IS NOT NULL
GROUP BY label ORDER BY n DESC, label
