-- The run to continue: the newest open run, else a new ID from the current time.
SELECT run_id, resumed FROM (
    SELECT run_id, true AS resumed, 0 AS pick
    FROM (SELECT run_id FROM run_ledger WHERE status = 'running'
          ORDER BY started_at DESC, run_id DESC LIMIT 1)
    UNION ALL
    SELECT strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), false, 1
) ORDER BY pick LIMIT 1
