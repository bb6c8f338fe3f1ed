-- Attempts per run and endpoint by status class, and distinct requests.
WITH calls AS (
    SELECT DISTINCT 'events' AS endpoint, call_id, run_id, batch_id, -1 AS sub_no, status FROM event_calls
    UNION ALL
    SELECT DISTINCT 'markets', call_id, run_id, batch_id, sub_no, status FROM market_calls
)
SELECT run_id, endpoint,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok_200,
       count(*) FILTER (WHERE status = 429) AS throttled_429,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_5xx,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 429) AND status NOT BETWEEN 500 AND 599)
           AS other,
       count(DISTINCT (batch_id, sub_no)) AS requests
FROM calls
GROUP BY run_id, endpoint
