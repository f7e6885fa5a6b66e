WITH {{parsed_requests}}
SELECT request_id, received_at, client, body, reason FROM parsed WHERE reason IS NOT NULL
