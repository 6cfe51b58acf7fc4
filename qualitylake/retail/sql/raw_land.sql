SELECT 'channels' AS entity, CAST(count(*) AS BIGINT) AS raw_records FROM channels
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
