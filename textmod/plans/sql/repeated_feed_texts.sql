WITH f AS (SELECT DISTINCT ON (comment_id) * FROM comment_feed WHERE content IS NOT NULL)
SELECT content, count(*) AS n_comments, count(DISTINCT author_id) AS n_authors,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM f GROUP BY content HAVING count(*) >= 5
