-- The newest run still marked running.
SELECT run_id, started_at
FROM run_ledger
WHERE status = 'running'
ORDER BY started_at DESC, run_id DESC
LIMIT 1
