-- Request batches of at most 50 IDs per run, in list order.
WITH ids AS (
    SELECT run_id,
           regexp_replace(
               CASE WHEN length(line) >= 2 AND regexp_matches(line, '^".*"$', 's')
                    THEN replace(substr(line, 2, length(line) - 2), '""', '"')
                    ELSE line END,
               '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS event_id,
           row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS position
    FROM id_lists
    WHERE line_no <> 0
)
SELECT run_id,
       (position // 50)::BIGINT AS batch_no,
       list(event_id ORDER BY position) AS ids,
       count(*)::INT AS n_ids
FROM ids
GROUP BY run_id, position // 50
