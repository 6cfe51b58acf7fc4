-- uses: validated_rows
SELECT entity, CAST(raw_records AS BIGINT) AS raw_records, CAST(silver_records AS BIGINT) AS silver_records,
       CAST(raw_records - silver_records AS BIGINT) AS invalid_records
FROM (
  SELECT 'channels' AS entity, (SELECT count(*) FROM channels) AS raw_records, (SELECT count(*) FROM ch_ok) AS silver_records
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM cu_ok)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM pr_ok)
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM st_ok)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM so_ok)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM oi_ok)
)
