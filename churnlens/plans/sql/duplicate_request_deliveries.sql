SELECT request_id, count(*) AS deliveries, min(received_at) AS first_received_at
FROM score_requests
GROUP BY request_id
HAVING count(*) > 1
