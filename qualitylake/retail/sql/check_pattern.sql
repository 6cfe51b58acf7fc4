SELECT 'customers' AS entity, customer_id AS record_id, 'customers_customer_id_pattern' AS rule_id, 'id format' AS rule_name,
       'customer_id must match ^CUST-[0-9]{8}$' AS rejection_reason
FROM customers WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{8}')
UNION ALL
SELECT 'products', product_id, 'products_product_id_pattern', 'id format', 'product_id must match ^SKU-[0-9]{7}$'
FROM products WHERE NOT regexp_full_match(product_id, 'SKU-[0-9]{7}')
UNION ALL
SELECT 'stores', store_id, 'stores_store_id_pattern', 'id format', 'store_id must match ^STORE-[0-9]{3}$'
FROM stores WHERE NOT regexp_full_match(store_id, 'STORE-[0-9]{3}')
UNION ALL
SELECT 'shop_orders', order_id, 'shop_orders_order_id_pattern', 'id format', 'order_id must match ^ORD-[0-9]{10}$'
FROM shop_orders WHERE NOT regexp_full_match(order_id, 'ORD-[0-9]{10}')
UNION ALL
SELECT 'shop_orders', order_id, 'shop_orders_customer_id_pattern', 'id format', 'customer_id must match ^CUST-[0-9]{8}$'
FROM shop_orders WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{8}')
UNION ALL
SELECT 'shop_orders', order_id, 'shop_orders_store_id_pattern', 'id format', 'store_id must match ^STORE-[0-9]{3}$'
FROM shop_orders WHERE NOT regexp_full_match(store_id, 'STORE-[0-9]{3}')
UNION ALL
SELECT 'order_items', order_item_id, 'order_items_order_item_id_pattern', 'id format', 'order_item_id must match ^ITEM-[0-9]{10}$'
FROM order_items WHERE NOT regexp_full_match(order_item_id, 'ITEM-[0-9]{10}')
UNION ALL
SELECT 'order_items', order_item_id, 'order_items_order_id_pattern', 'id format', 'order_id must match ^ORD-[0-9]{10}$'
FROM order_items WHERE NOT regexp_full_match(order_id, 'ORD-[0-9]{10}')
UNION ALL
SELECT 'order_items', order_item_id, 'order_items_product_id_pattern', 'id format', 'product_id must match ^SKU-[0-9]{7}$'
FROM order_items WHERE NOT regexp_full_match(product_id, 'SKU-[0-9]{7}')
