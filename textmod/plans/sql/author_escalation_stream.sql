WITH flagged AS (
    SELECT DISTINCT comment_id, author_id, posted_at FROM comment_feed
    WHERE comment_id IN (SELECT comment_id FROM feed_verdicts WHERE hate_probability > 0.5)
), marked AS (
    SELECT *, CASE WHEN posted_at - lag(posted_at) OVER w <= INTERVAL 168 HOURS THEN 0 ELSE 1 END AS starts
    FROM flagged WINDOW w AS (PARTITION BY author_id ORDER BY posted_at)
), series AS (
    SELECT author_id, posted_at, sum(starts) OVER (PARTITION BY author_id ORDER BY posted_at, comment_id ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
)
SELECT author_id, list(posted_at ORDER BY posted_at)[3] AS blocked_from, max(posted_at) + INTERVAL 168 HOURS AS blocked_until, count(*) AS flagged
FROM series GROUP BY author_id, n HAVING count(*) >= 3
