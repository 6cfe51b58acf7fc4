SELECT run_id, status, written_at
FROM run_log
WHERE written_at IS NOT NULL
ORDER BY written_at DESC, run_id DESC, (status = 'pass') DESC, quality.invalid_rate DESC NULLS LAST
LIMIT 1
