-- uses: validated_rows, first_pass_violations, orphan_violations
SELECT r.entity, CAST(r.raw_records AS BIGINT) AS raw_records,
       CAST(r.raw_records - r.silver_records AS BIGINT) AS invalid_records,
       coalesce(CAST(r.raw_records - r.silver_records AS DOUBLE) / nullif(r.raw_records, 0), 0.0) AS invalid_rate,
       t.rule_id AS top_rule, CAST(coalesce(t.n, 0) AS BIGINT) AS top_rule_records
FROM (
  SELECT 'channels' AS entity, (SELECT count(*) FROM channels) AS raw_records, (SELECT count(*) FROM ch_ok) AS silver_records
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM cu_ok)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM pr_ok)
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM st_ok)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM so_ok)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM oi_ok)
) r
LEFT JOIN (
  SELECT entity, rule_id, n FROM (
    SELECT entity, rule_id, n, row_number() OVER (PARTITION BY entity ORDER BY n DESC, rule_id) AS k
    FROM (
      SELECT entity, rule_id, count(*) AS n
      FROM (SELECT entity, rule_id FROM first_pass_violations UNION ALL SELECT entity, rule_id FROM orphan_violations)
      GROUP BY entity, rule_id
    )
  ) WHERE k = 1
) t ON t.entity = r.entity
