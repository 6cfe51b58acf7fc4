SELECT 'channels' AS entity, 'channel' AS column_name, count(*) AS row_count, count(*) - count(channel) AS null_count, count(DISTINCT channel) AS distinct_count FROM channels
UNION ALL SELECT 'channels', 'description', count(*), count(*) - count(description), count(DISTINCT description) FROM channels
UNION ALL SELECT 'customers', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'customers', 'segment', count(*), count(*) - count(segment), count(DISTINCT segment) FROM customers
UNION ALL SELECT 'customers', 'region', count(*), count(*) - count(region), count(DISTINCT region) FROM customers
UNION ALL SELECT 'customers', 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at) FROM customers
UNION ALL SELECT 'customers', 'is_active', count(*), count(*) - count(is_active), count(DISTINCT is_active) FROM customers
UNION ALL SELECT 'products', 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'products', 'category', count(*), count(*) - count(category), count(DISTINCT category) FROM products
UNION ALL SELECT 'products', 'base_price', count(*), count(*) - count(base_price), count(DISTINCT base_price) FROM products
UNION ALL SELECT 'products', 'is_active', count(*), count(*) - count(is_active), count(DISTINCT is_active) FROM products
UNION ALL SELECT 'stores', 'store_id', count(*), count(*) - count(store_id), count(DISTINCT store_id) FROM stores
UNION ALL SELECT 'stores', 'region', count(*), count(*) - count(region), count(DISTINCT region) FROM stores
UNION ALL SELECT 'stores', 'store_type', count(*), count(*) - count(store_type), count(DISTINCT store_type) FROM stores
UNION ALL SELECT 'shop_orders', 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'store_id', count(*), count(*) - count(store_id), count(DISTINCT store_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'channel', count(*), count(*) - count(channel), count(DISTINCT channel) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_status', count(*), count(*) - count(order_status), count(DISTINCT order_status) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_date', count(*), count(*) - count(order_date), count(DISTINCT order_date) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at) FROM shop_orders
UNION ALL SELECT 'order_items', 'order_item_id', count(*), count(*) - count(order_item_id), count(DISTINCT order_item_id) FROM order_items
UNION ALL SELECT 'order_items', 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM order_items
UNION ALL SELECT 'order_items', 'quantity', count(*), count(*) - count(quantity), count(DISTINCT quantity) FROM order_items
UNION ALL SELECT 'order_items', 'unit_price', count(*), count(*) - count(unit_price), count(DISTINCT unit_price) FROM order_items
