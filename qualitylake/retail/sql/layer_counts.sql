-- uses: validated_rows
SELECT entity, layer, CAST(records AS BIGINT) AS records FROM (
  SELECT 'channels' AS entity, 'raw' AS layer, (SELECT count(*) FROM channels) AS records
  UNION ALL SELECT 'channels', 'silver', (SELECT count(*) FROM ch_ok)
  UNION ALL SELECT 'customers', 'raw', (SELECT count(*) FROM customers)
  UNION ALL SELECT 'customers', 'silver', (SELECT count(*) FROM cu_ok)
  UNION ALL SELECT 'products', 'raw', (SELECT count(*) FROM products)
  UNION ALL SELECT 'products', 'silver', (SELECT count(*) FROM pr_ok)
  UNION ALL SELECT 'stores', 'raw', (SELECT count(*) FROM stores)
  UNION ALL SELECT 'stores', 'silver', (SELECT count(*) FROM st_ok)
  UNION ALL SELECT 'shop_orders', 'raw', (SELECT count(*) FROM shop_orders)
  UNION ALL SELECT 'shop_orders', 'silver', (SELECT count(*) FROM so_ok)
  UNION ALL SELECT 'order_items', 'raw', (SELECT count(*) FROM order_items)
  UNION ALL SELECT 'order_items', 'silver', (SELECT count(*) FROM oi_ok)
)
