WITH log AS (SELECT DISTINCT ON (log_id) * FROM request_log)
SELECT model_version, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS calls,
       count(*) FILTER (WHERE status >= 500) AS errors, avg(latency_ms) AS mean_latency_ms
FROM log WHERE path = '/api/v1/predict' AND model_version IS NOT NULL
GROUP BY 1, 2
