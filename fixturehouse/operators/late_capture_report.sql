-- Calls made more than an hour after their run started.
WITH calls AS (
    SELECT DISTINCT 'events' AS endpoint, call_id, run_id, called_at FROM event_calls
    UNION ALL
    SELECT DISTINCT 'markets', call_id, run_id, called_at FROM market_calls
)
SELECT c.endpoint, c.call_id, c.run_id,
       floor(epoch_us(c.called_at - l.started_at) / 1000000)::BIGINT AS lag_s
FROM calls c JOIN run_ledger l USING (run_id)
WHERE epoch_us(c.called_at - l.started_at) > 3600000000::BIGINT
