-- Completed runs: duration, landed events and the change since the previous completed run.
WITH calls AS (SELECT DISTINCT * FROM event_calls),
final AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, batch_id
                                     ORDER BY attempt DESC, called_at DESC, call_id DESC) AS rn
        FROM calls) WHERE rn = 1
),
docs AS (
    SELECT run_id, unnest(json_extract_string(body, '$[*].id')) AS event_id
    FROM final
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
events AS (SELECT run_id, count(DISTINCT event_id) AS events FROM docs WHERE event_id IS NOT NULL GROUP BY run_id),
done AS (
    SELECT l.run_id, l.started_at,
           floor(epoch_us(l.completed_at - l.started_at) / 1000000)::BIGINT AS duration_s,
           coalesce(e.events, 0) AS events
    FROM run_ledger l LEFT JOIN events e USING (run_id)
    WHERE l.status = 'completed'
)
SELECT run_id, duration_s, events,
       lag(events) OVER (ORDER BY started_at, run_id) AS prev_events,
       events - lag(events) OVER (ORDER BY started_at, run_id) AS events_delta
FROM done
