WITH log AS (SELECT DISTINCT ON (log_id) * FROM request_log)
SELECT pod, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE status = 504) AS timeouts,
       (count(*) FILTER (WHERE status >= 500))::DOUBLE / count(*)::DOUBLE AS error_share
FROM log GROUP BY 1, 2
