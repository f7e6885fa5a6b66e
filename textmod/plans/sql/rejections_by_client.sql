WITH {{parsed_requests}}
SELECT client, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       (count(*) FILTER (WHERE reason IS NOT NULL))::DOUBLE / count(*)::DOUBLE AS rejected_share
FROM parsed GROUP BY 1, 2
