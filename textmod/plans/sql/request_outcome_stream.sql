WITH requests AS (
    SELECT DISTINCT request_id, client, received_at FROM score_requests
), answers AS (
    SELECT request_id, max_by(struct_pack(status, ts), struct_pack(ts, log_id)) AS answer
    FROM request_log WHERE request_id IS NOT NULL GROUP BY request_id
)
SELECT client, date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (answer.status < 400) AS answered, count(*) FILTER (answer.status BETWEEN 400 AND 499) AS rejected,
       count(*) FILTER (answer.status >= 500) AS failed, count(*) FILTER (answer IS NULL) AS unanswered,
       max(epoch_us(answer.ts) - epoch_us(received_at)) / 1000000 AS slowest_seconds
FROM requests LEFT JOIN answers USING (request_id) GROUP BY ALL
