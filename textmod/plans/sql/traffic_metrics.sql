WITH log AS (SELECT DISTINCT ON (log_id) * FROM request_log),
w AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start FROM log)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, method, path, status,
       count(*) AS requests, count(latency_ms) AS latency_count, coalesce(sum(latency_ms), 0) AS latency_sum_ms,
       count(*) FILTER (WHERE latency_ms <= 100) AS latency_le_100ms,
       count(*) FILTER (WHERE latency_ms <= 500) AS latency_le_500ms,
       count(*) FILTER (WHERE latency_ms <= 1000) AS latency_le_1000ms,
       count(*) FILTER (WHERE latency_ms <= 5000) AS latency_le_5000ms
FROM w GROUP BY window_start, method, path, status
