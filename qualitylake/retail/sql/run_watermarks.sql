SELECT run_id, status, written_at, invalid_rate, raw_records, silver_records
FROM (
  SELECT run_id, status, written_at, quality.invalid_rate AS invalid_rate,
         CAST(coalesce(list_sum(list_transform(raw_counts, lambda x: coalesce(x.records, 0))), 0) AS BIGINT) AS raw_records,
         CAST(coalesce(list_sum(list_transform(silver_counts, lambda x: coalesce(x.records, 0))), 0) AS BIGINT) AS silver_records,
         row_number() OVER (
           PARTITION BY run_id
           ORDER BY written_at DESC NULLS LAST, (status = 'pass') DESC, quality.invalid_rate DESC NULLS LAST
         ) AS rn
  FROM run_log
)
WHERE rn = 1
