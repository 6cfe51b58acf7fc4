SELECT environment, CAST(written_at AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'fail') AS BIGINT) AS failed_runs,
       avg(invalid_rate) AS mean_invalid_rate, max(invalid_rate) AS max_invalid_rate
FROM (
  SELECT run_id, status, environment, written_at, quality.invalid_rate AS invalid_rate,
         row_number() OVER (
           PARTITION BY run_id
           ORDER BY written_at DESC NULLS LAST, (status = 'pass') DESC, quality.invalid_rate DESC NULLS LAST
         ) AS rn
  FROM run_log
)
WHERE rn = 1 AND written_at IS NOT NULL
GROUP BY environment, CAST(written_at AS DATE)
