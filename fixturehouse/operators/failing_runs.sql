-- Runs where more than a tenth of the distinct requested events failed:
-- asked for by a failed request, or absent from every successful body.
WITH lines AS (
    SELECT run_id,
           regexp_replace(
               CASE WHEN length(line) >= 2 AND regexp_matches(line, '^".*"$', 's')
                    THEN replace(substr(line, 2, length(line) - 2), '""', '"')
                    ELSE line END,
               '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS event_id
    FROM id_lists WHERE line_no <> 0
),
calls AS (SELECT DISTINCT * FROM event_calls),
final AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, batch_id
                                     ORDER BY attempt DESC, called_at DESC, call_id DESC) AS rn
        FROM calls) WHERE rn = 1
),
returned AS (
    SELECT DISTINCT run_id, unnest(json_extract_string(body, '$[*].id')) AS event_id
    FROM final
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
failed AS (
    SELECT DISTINCT run_id, unnest(requested) AS event_id
    FROM final
    WHERE NOT coalesce(status = 200 AND json_valid(body), false)
),
requested AS (SELECT run_id, count(DISTINCT event_id) AS requested FROM lines GROUP BY run_id),
missing AS (
    SELECT DISTINCT l.run_id, l.event_id FROM lines l
    LEFT JOIN returned r ON r.run_id = l.run_id AND r.event_id = l.event_id
    WHERE r.event_id IS NULL
),
failed_ids AS (SELECT run_id, event_id FROM failed UNION SELECT run_id, event_id FROM missing),
failed_n AS (SELECT run_id, count(DISTINCT event_id) AS failed FROM failed_ids GROUP BY run_id)
SELECT q.run_id, q.requested, coalesce(f.failed, 0) AS failed,
       coalesce(f.failed, 0)::DOUBLE / q.requested::DOUBLE AS failure_rate
FROM requested q LEFT JOIN failed_n f USING (run_id)
WHERE q.requested > 0 AND coalesce(f.failed, 0)::DOUBLE / q.requested::DOUBLE > 0.1
