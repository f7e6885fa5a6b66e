WITH {{parsed_requests}},
log AS (SELECT DISTINCT ON (log_id) * FROM request_log WHERE request_id IS NOT NULL),
per AS (
  SELECT request_id, count(*) AS log_lines, arg_max(status, (ts, log_id)) AS logged_status
  FROM log GROUP BY request_id
)
SELECT p.request_id, p.reason IS NULL AS valid, coalesce(per.log_lines, 0) AS log_lines, per.logged_status,
       coalesce(per.log_lines, 0) = 0
         OR (p.reason IS NULL AND coalesce(per.logged_status = 422, false))
         OR (p.reason IS NOT NULL AND coalesce(per.logged_status = 200, false)) AS mismatch
FROM parsed p LEFT JOIN per USING (request_id)
