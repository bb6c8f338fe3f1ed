-- Requested event IDs per run: every non-header CSV line, unquoted and
-- stripped of Unicode white space, with its 0-based rank within the run.
SELECT run_id,
       line_no,
       regexp_replace(
           CASE WHEN length(line) >= 2 AND regexp_matches(line, '^".*"$', 's')
                THEN replace(substr(line, 2, length(line) - 2), '""', '"')
                ELSE line END,
           '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS event_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1)::BIGINT AS position
FROM id_lists
WHERE line_no <> 0
