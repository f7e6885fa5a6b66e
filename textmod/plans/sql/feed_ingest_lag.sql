WITH f AS (SELECT DISTINCT ON (comment_id) * FROM comment_feed),
l AS (SELECT to_timestamp(floor(epoch(posted_at) / 3600) * 3600) AS hour_start,
             (epoch_us(ingested_at) - epoch_us(posted_at))::DOUBLE / 1000000.0 AS lag FROM f)
SELECT hour_start, count(*) AS comments, count(*) FILTER (WHERE lag > 3600.0) AS late_comments,
       max(lag) AS max_lag_seconds
FROM l GROUP BY hour_start
