-- Every first-pass violation of the six retail tables, one row per (row, broken rule),
-- judged on as-of day 2026-07-01.  Written as plain SQL to check the DataFrame validator.
first_pass_violations AS (
  SELECT 'channels' AS entity, CAST(channel AS VARCHAR) AS record_id, 'channels_channel_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'channel is required' AS rejection_reason, 'channels' || ':' || 'not_null' AS kind_key FROM channels WHERE channel IS NULL
  UNION ALL
  SELECT 'channels' AS entity, CAST(channel AS VARCHAR) AS record_id, 'channels_channel_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'channel must be one of [''web'', ''mobile'', ''marketplace'', ''store'']' AS rejection_reason, 'channels' || ':' || 'accepted_values' AS kind_key FROM channels WHERE channel IS NOT NULL AND channel NOT IN ('web', 'mobile', 'marketplace', 'store')
  UNION ALL
  SELECT 'channels' AS entity, CAST(channel AS VARCHAR) AS record_id, 'channels_description_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'description is required' AS rejection_reason, 'channels' || ':' || 'not_null' AS kind_key FROM channels WHERE description IS NULL
  UNION ALL
  SELECT 'channels' AS entity, CAST(channel AS VARCHAR) AS record_id, 'channels_channel_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'channel must be unique' AS rejection_reason, 'channels' || ':' || 'unique' AS kind_key FROM channels WHERE channel IN (SELECT channel FROM channels WHERE channel IS NOT NULL GROUP BY channel HAVING count(*) > 1)
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_customer_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'customer_id is required' AS rejection_reason, 'customers' || ':' || 'not_null' AS kind_key FROM customers WHERE customer_id IS NULL
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_segment_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'segment is required' AS rejection_reason, 'customers' || ':' || 'not_null' AS kind_key FROM customers WHERE segment IS NULL
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_segment_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'segment must be one of [''consumer'', ''corporate'', ''home_office'']' AS rejection_reason, 'customers' || ':' || 'accepted_values' AS kind_key FROM customers WHERE segment IS NOT NULL AND segment NOT IN ('consumer', 'corporate', 'home_office')
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_region_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'region is required' AS rejection_reason, 'customers' || ':' || 'not_null' AS kind_key FROM customers WHERE region IS NULL
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_region_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'region must be one of [''north'', ''central'', ''south'', ''online'']' AS rejection_reason, 'customers' || ':' || 'accepted_values' AS kind_key FROM customers WHERE region IS NOT NULL AND region NOT IN ('north', 'central', 'south', 'online')
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_created_at_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'created_at is required' AS rejection_reason, 'customers' || ':' || 'not_null' AS kind_key FROM customers WHERE created_at IS NULL
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_is_active_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'is_active is required' AS rejection_reason, 'customers' || ':' || 'not_null' AS kind_key FROM customers WHERE is_active IS NULL
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_customer_id_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'customer_id must be unique' AS rejection_reason, 'customers' || ':' || 'unique' AS kind_key FROM customers WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS record_id, 'customers_created_at_not_future' AS rule_id, 'future date check' AS rule_name, 'error' AS severity, 'created_at must not be in the future' AS rejection_reason, 'customers' || ':' || 'not_future' AS kind_key FROM customers WHERE CAST(created_at AS DATE) > DATE '2026-07-01'
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_product_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'product_id is required' AS rejection_reason, 'products' || ':' || 'not_null' AS kind_key FROM products WHERE product_id IS NULL
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_category_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'category is required' AS rejection_reason, 'products' || ':' || 'not_null' AS kind_key FROM products WHERE category IS NULL
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_category_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'category must be one of [''electronics'', ''grocery'', ''apparel'', ''home'', ''sports'', ''beauty'']' AS rejection_reason, 'products' || ':' || 'accepted_values' AS kind_key FROM products WHERE category IS NOT NULL AND category NOT IN ('electronics', 'grocery', 'apparel', 'home', 'sports', 'beauty')
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_base_price_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'base_price is required' AS rejection_reason, 'products' || ':' || 'not_null' AS kind_key FROM products WHERE base_price IS NULL
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_base_price_min_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'base_price must be >= 0.01' AS rejection_reason, 'products' || ':' || 'min_value' AS kind_key FROM products WHERE base_price < 0.01
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_base_price_max_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'base_price must be <= 5000.0' AS rejection_reason, 'products' || ':' || 'max_value' AS kind_key FROM products WHERE (base_price > 5000.0 OR isnan(base_price))
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_is_active_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'is_active is required' AS rejection_reason, 'products' || ':' || 'not_null' AS kind_key FROM products WHERE is_active IS NULL
  UNION ALL
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS record_id, 'products_product_id_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'product_id must be unique' AS rejection_reason, 'products' || ':' || 'unique' AS kind_key FROM products WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_store_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'store_id is required' AS rejection_reason, 'stores' || ':' || 'not_null' AS kind_key FROM stores WHERE store_id IS NULL
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_region_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'region is required' AS rejection_reason, 'stores' || ':' || 'not_null' AS kind_key FROM stores WHERE region IS NULL
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_region_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'region must be one of [''north'', ''central'', ''south'', ''online'']' AS rejection_reason, 'stores' || ':' || 'accepted_values' AS kind_key FROM stores WHERE region IS NOT NULL AND region NOT IN ('north', 'central', 'south', 'online')
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_store_type_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'store_type is required' AS rejection_reason, 'stores' || ':' || 'not_null' AS kind_key FROM stores WHERE store_type IS NULL
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_store_type_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'store_type must be one of [''flagship'', ''outlet'', ''fulfillment'', ''online'']' AS rejection_reason, 'stores' || ':' || 'accepted_values' AS kind_key FROM stores WHERE store_type IS NOT NULL AND store_type NOT IN ('flagship', 'outlet', 'fulfillment', 'online')
  UNION ALL
  SELECT 'stores' AS entity, CAST(store_id AS VARCHAR) AS record_id, 'stores_store_id_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'store_id must be unique' AS rejection_reason, 'stores' || ':' || 'unique' AS kind_key FROM stores WHERE store_id IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'order_id is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE order_id IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_customer_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'customer_id is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE customer_id IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_store_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'store_id is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE store_id IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_channel_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'channel is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE channel IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_channel_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'channel must be one of [''web'', ''mobile'', ''marketplace'', ''store'']' AS rejection_reason, 'shop_orders' || ':' || 'accepted_values' AS kind_key FROM shop_orders WHERE channel IS NOT NULL AND channel NOT IN ('web', 'mobile', 'marketplace', 'store')
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_status_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'order_status is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE order_status IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_status_accepted_values' AS rule_id, 'accepted values' AS rule_name, 'error' AS severity, 'order_status must be one of [''created'', ''paid'', ''shipped'', ''cancelled'', ''refunded'']' AS rejection_reason, 'shop_orders' || ':' || 'accepted_values' AS kind_key FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('created', 'paid', 'shipped', 'cancelled', 'refunded')
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_date_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'order_date is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE order_date IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_created_at_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'created_at is required' AS rejection_reason, 'shop_orders' || ':' || 'not_null' AS kind_key FROM shop_orders WHERE created_at IS NULL
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_id_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'order_id must be unique' AS rejection_reason, 'shop_orders' || ':' || 'unique' AS kind_key FROM shop_orders WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_order_date_not_future' AS rule_id, 'future date check' AS rule_name, 'error' AS severity, 'order_date must not be in the future' AS rejection_reason, 'shop_orders' || ':' || 'not_future' AS kind_key FROM shop_orders WHERE CAST(order_date AS DATE) > DATE '2026-07-01'
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_created_at_not_future' AS rule_id, 'future date check' AS rule_name, 'error' AS severity, 'created_at must not be in the future' AS rejection_reason, 'shop_orders' || ':' || 'not_future' AS kind_key FROM shop_orders WHERE CAST(created_at AS DATE) > DATE '2026-07-01'
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_customer_id_fk' AS rule_id, 'referential integrity' AS rule_name, 'error' AS severity, 'customer_id must exist in customers.customer_id' AS rejection_reason, 'shop_orders' || ':' || 'fk' AS kind_key FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_store_id_fk' AS rule_id, 'referential integrity' AS rule_name, 'error' AS severity, 'store_id must exist in stores.store_id' AS rejection_reason, 'shop_orders' || ':' || 'fk' AS kind_key FROM shop_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_channel_fk' AS rule_id, 'referential integrity' AS rule_name, 'error' AS severity, 'channel must exist in channels.channel' AS rejection_reason, 'shop_orders' || ':' || 'fk' AS kind_key FROM shop_orders WHERE channel IS NOT NULL AND channel NOT IN (SELECT channel FROM channels WHERE channel IS NOT NULL)
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_order_item_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'order_item_id is required' AS rejection_reason, 'order_items' || ':' || 'not_null' AS kind_key FROM order_items WHERE order_item_id IS NULL
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_order_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'order_id is required' AS rejection_reason, 'order_items' || ':' || 'not_null' AS kind_key FROM order_items WHERE order_id IS NULL
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_product_id_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'product_id is required' AS rejection_reason, 'order_items' || ':' || 'not_null' AS kind_key FROM order_items WHERE product_id IS NULL
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_quantity_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'quantity is required' AS rejection_reason, 'order_items' || ':' || 'not_null' AS kind_key FROM order_items WHERE quantity IS NULL
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_quantity_min_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'quantity must be >= 1' AS rejection_reason, 'order_items' || ':' || 'min_value' AS kind_key FROM order_items WHERE quantity < 1.0
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_quantity_max_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'quantity must be <= 100' AS rejection_reason, 'order_items' || ':' || 'max_value' AS kind_key FROM order_items WHERE quantity > 100.0
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_unit_price_not_null' AS rule_id, 'null check' AS rule_name, 'error' AS severity, 'unit_price is required' AS rejection_reason, 'order_items' || ':' || 'not_null' AS kind_key FROM order_items WHERE unit_price IS NULL
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_unit_price_min_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'unit_price must be >= 0.01' AS rejection_reason, 'order_items' || ':' || 'min_value' AS kind_key FROM order_items WHERE unit_price < 0.01
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_unit_price_max_value' AS rule_id, 'numeric range' AS rule_name, 'error' AS severity, 'unit_price must be <= 5000.0' AS rejection_reason, 'order_items' || ':' || 'max_value' AS kind_key FROM order_items WHERE (unit_price > 5000.0 OR isnan(unit_price))
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_order_item_id_unique' AS rule_id, 'primary key uniqueness' AS rule_name, 'error' AS severity, 'order_item_id must be unique' AS rejection_reason, 'order_items' || ':' || 'unique' AS kind_key FROM order_items WHERE order_item_id IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_order_id_fk' AS rule_id, 'referential integrity' AS rule_name, 'error' AS severity, 'order_id must exist in shop_orders.order_id' AS rejection_reason, 'order_items' || ':' || 'fk' AS kind_key FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, 'order_items_product_id_fk' AS rule_id, 'referential integrity' AS rule_name, 'error' AS severity, 'product_id must exist in products.product_id' AS rejection_reason, 'order_items' || ':' || 'fk' AS kind_key FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
)
