WITH {{parsed_requests}}
SELECT request_id, received_at, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN try(json_extract_string(body, '$.text')) END AS text, reason
FROM parsed
