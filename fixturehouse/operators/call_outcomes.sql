-- Final attempt of every lookup request and how it ended.
WITH calls AS (
    SELECT DISTINCT 'event' AS entity_type, call_id, run_id, batch_id, NULL::INT AS sub_no, attempt,
           called_at, status, fault, body
    FROM event_calls
    UNION ALL
    SELECT DISTINCT 'market', call_id, run_id, batch_id, sub_no, attempt, called_at, status, fault, body
    FROM market_calls
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_type, run_id, batch_id, sub_no
                                 ORDER BY attempt DESC, called_at DESC, call_id DESC) AS rn
    FROM calls
),
attempts AS (
    SELECT entity_type, run_id, batch_id, sub_no, count(DISTINCT attempt)::INT AS attempts
    FROM calls GROUP BY ALL
)
SELECT r.entity_type, r.run_id, r.batch_id, r.sub_no, r.call_id AS final_call_id, a.attempts,
       CASE WHEN r.status = 200 AND json_valid(r.body) THEN 'ok'
            WHEN r.status = 200 THEN 'unknown'
            WHEN r.status = 429 THEN '429'
            WHEN r.status = 404 THEN '404'
            WHEN r.status BETWEEN 500 AND 599 THEN '5xx'
            WHEN r.status IS NOT NULL THEN r.status::VARCHAR
            WHEN coalesce(r.fault, '') LIKE 'timeout%' THEN 'timeout'
            ELSE 'network' END AS outcome,
       r.attempt::INT AS retry_count,
       (CASE WHEN r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
             THEN json_array_length(r.body) ELSE 0 END)::INT AS documents
FROM ranked r
JOIN attempts a USING (entity_type, run_id, batch_id)
WHERE r.rn = 1 AND r.sub_no IS NOT DISTINCT FROM a.sub_no
