WITH calls AS (
  SELECT DISTINCT 'event' AS kind, call_id, called_at, status FROM event_calls
  UNION ALL SELECT DISTINCT 'market', call_id, called_at, status FROM market_calls
), loads AS (
  SELECT a.kind, a.call_id, any_value(a.status) AS status, count(*) - 1 AS load
  FROM calls a JOIN calls b ON b.called_at BETWEEN a.called_at - INTERVAL 10 SECOND AND a.called_at
  GROUP BY a.kind, a.call_id
)
SELECT load, count(*) AS calls, count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status = 429) / count(*) AS throttled_share
FROM loads GROUP BY load
