-- The first-pass rules of the six retail contracts (freshness aside), judged on
-- as-of day 2026-07-01, with their summary wording.
rule_catalog AS (
  SELECT * FROM (VALUES
    ('channels', 'channels_channel_schema_present', 'schema validation', 'error', 'Column channel must be present'),
    ('channels', 'channels_channel_not_null', 'null check', 'error', 'channel must not be null'),
    ('channels', 'channels_channel_accepted_values', 'accepted values', 'error', 'channel accepted values: web, mobile, marketplace, store'),
    ('channels', 'channels_description_schema_present', 'schema validation', 'error', 'Column description must be present'),
    ('channels', 'channels_description_not_null', 'null check', 'error', 'description must not be null'),
    ('channels', 'channels_channel_unique', 'primary key uniqueness', 'error', 'channel duplicates are not allowed'),
    ('customers', 'customers_customer_id_schema_present', 'schema validation', 'error', 'Column customer_id must be present'),
    ('customers', 'customers_customer_id_not_null', 'null check', 'error', 'customer_id must not be null'),
    ('customers', 'customers_segment_schema_present', 'schema validation', 'error', 'Column segment must be present'),
    ('customers', 'customers_segment_not_null', 'null check', 'error', 'segment must not be null'),
    ('customers', 'customers_segment_accepted_values', 'accepted values', 'error', 'segment accepted values: consumer, corporate, home_office'),
    ('customers', 'customers_region_schema_present', 'schema validation', 'error', 'Column region must be present'),
    ('customers', 'customers_region_not_null', 'null check', 'error', 'region must not be null'),
    ('customers', 'customers_region_accepted_values', 'accepted values', 'error', 'region accepted values: north, central, south, online'),
    ('customers', 'customers_created_at_schema_present', 'schema validation', 'error', 'Column created_at must be present'),
    ('customers', 'customers_created_at_not_null', 'null check', 'error', 'created_at must not be null'),
    ('customers', 'customers_is_active_schema_present', 'schema validation', 'error', 'Column is_active must be present'),
    ('customers', 'customers_is_active_not_null', 'null check', 'error', 'is_active must not be null'),
    ('customers', 'customers_customer_id_unique', 'primary key uniqueness', 'error', 'customer_id duplicates are not allowed'),
    ('customers', 'customers_created_at_not_future', 'future date check', 'error', 'created_at must be <= 2026-07-01'),
    ('products', 'products_product_id_schema_present', 'schema validation', 'error', 'Column product_id must be present'),
    ('products', 'products_product_id_not_null', 'null check', 'error', 'product_id must not be null'),
    ('products', 'products_category_schema_present', 'schema validation', 'error', 'Column category must be present'),
    ('products', 'products_category_not_null', 'null check', 'error', 'category must not be null'),
    ('products', 'products_category_accepted_values', 'accepted values', 'error', 'category accepted values: electronics, grocery, apparel, home, sports, beauty'),
    ('products', 'products_base_price_schema_present', 'schema validation', 'error', 'Column base_price must be present'),
    ('products', 'products_base_price_not_null', 'null check', 'error', 'base_price must not be null'),
    ('products', 'products_base_price_min_value', 'numeric range', 'error', 'base_price minimum: 0.01'),
    ('products', 'products_base_price_max_value', 'numeric range', 'error', 'base_price maximum: 5000.0'),
    ('products', 'products_is_active_schema_present', 'schema validation', 'error', 'Column is_active must be present'),
    ('products', 'products_is_active_not_null', 'null check', 'error', 'is_active must not be null'),
    ('products', 'products_product_id_unique', 'primary key uniqueness', 'error', 'product_id duplicates are not allowed'),
    ('stores', 'stores_store_id_schema_present', 'schema validation', 'error', 'Column store_id must be present'),
    ('stores', 'stores_store_id_not_null', 'null check', 'error', 'store_id must not be null'),
    ('stores', 'stores_region_schema_present', 'schema validation', 'error', 'Column region must be present'),
    ('stores', 'stores_region_not_null', 'null check', 'error', 'region must not be null'),
    ('stores', 'stores_region_accepted_values', 'accepted values', 'error', 'region accepted values: north, central, south, online'),
    ('stores', 'stores_store_type_schema_present', 'schema validation', 'error', 'Column store_type must be present'),
    ('stores', 'stores_store_type_not_null', 'null check', 'error', 'store_type must not be null'),
    ('stores', 'stores_store_type_accepted_values', 'accepted values', 'error', 'store_type accepted values: flagship, outlet, fulfillment, online'),
    ('stores', 'stores_store_id_unique', 'primary key uniqueness', 'error', 'store_id duplicates are not allowed'),
    ('shop_orders', 'shop_orders_order_id_schema_present', 'schema validation', 'error', 'Column order_id must be present'),
    ('shop_orders', 'shop_orders_order_id_not_null', 'null check', 'error', 'order_id must not be null'),
    ('shop_orders', 'shop_orders_customer_id_schema_present', 'schema validation', 'error', 'Column customer_id must be present'),
    ('shop_orders', 'shop_orders_customer_id_not_null', 'null check', 'error', 'customer_id must not be null'),
    ('shop_orders', 'shop_orders_store_id_schema_present', 'schema validation', 'error', 'Column store_id must be present'),
    ('shop_orders', 'shop_orders_store_id_not_null', 'null check', 'error', 'store_id must not be null'),
    ('shop_orders', 'shop_orders_channel_schema_present', 'schema validation', 'error', 'Column channel must be present'),
    ('shop_orders', 'shop_orders_channel_not_null', 'null check', 'error', 'channel must not be null'),
    ('shop_orders', 'shop_orders_channel_accepted_values', 'accepted values', 'error', 'channel accepted values: web, mobile, marketplace, store'),
    ('shop_orders', 'shop_orders_order_status_schema_present', 'schema validation', 'error', 'Column order_status must be present'),
    ('shop_orders', 'shop_orders_order_status_not_null', 'null check', 'error', 'order_status must not be null'),
    ('shop_orders', 'shop_orders_order_status_accepted_values', 'accepted values', 'error', 'order_status accepted values: created, paid, shipped, cancelled, refunded'),
    ('shop_orders', 'shop_orders_order_date_schema_present', 'schema validation', 'error', 'Column order_date must be present'),
    ('shop_orders', 'shop_orders_order_date_not_null', 'null check', 'error', 'order_date must not be null'),
    ('shop_orders', 'shop_orders_created_at_schema_present', 'schema validation', 'error', 'Column created_at must be present'),
    ('shop_orders', 'shop_orders_created_at_not_null', 'null check', 'error', 'created_at must not be null'),
    ('shop_orders', 'shop_orders_order_id_unique', 'primary key uniqueness', 'error', 'order_id duplicates are not allowed'),
    ('shop_orders', 'shop_orders_order_date_not_future', 'future date check', 'error', 'order_date must be <= 2026-07-01'),
    ('shop_orders', 'shop_orders_created_at_not_future', 'future date check', 'error', 'created_at must be <= 2026-07-01'),
    ('shop_orders', 'shop_orders_customer_id_fk', 'referential integrity', 'error', 'customer_id references customers.customer_id'),
    ('shop_orders', 'shop_orders_store_id_fk', 'referential integrity', 'error', 'store_id references stores.store_id'),
    ('shop_orders', 'shop_orders_channel_fk', 'referential integrity', 'error', 'channel references channels.channel'),
    ('order_items', 'order_items_order_item_id_schema_present', 'schema validation', 'error', 'Column order_item_id must be present'),
    ('order_items', 'order_items_order_item_id_not_null', 'null check', 'error', 'order_item_id must not be null'),
    ('order_items', 'order_items_order_id_schema_present', 'schema validation', 'error', 'Column order_id must be present'),
    ('order_items', 'order_items_order_id_not_null', 'null check', 'error', 'order_id must not be null'),
    ('order_items', 'order_items_product_id_schema_present', 'schema validation', 'error', 'Column product_id must be present'),
    ('order_items', 'order_items_product_id_not_null', 'null check', 'error', 'product_id must not be null'),
    ('order_items', 'order_items_quantity_schema_present', 'schema validation', 'error', 'Column quantity must be present'),
    ('order_items', 'order_items_quantity_not_null', 'null check', 'error', 'quantity must not be null'),
    ('order_items', 'order_items_quantity_min_value', 'numeric range', 'error', 'quantity minimum: 1'),
    ('order_items', 'order_items_quantity_max_value', 'numeric range', 'error', 'quantity maximum: 100'),
    ('order_items', 'order_items_unit_price_schema_present', 'schema validation', 'error', 'Column unit_price must be present'),
    ('order_items', 'order_items_unit_price_not_null', 'null check', 'error', 'unit_price must not be null'),
    ('order_items', 'order_items_unit_price_min_value', 'numeric range', 'error', 'unit_price minimum: 0.01'),
    ('order_items', 'order_items_unit_price_max_value', 'numeric range', 'error', 'unit_price maximum: 5000.0'),
    ('order_items', 'order_items_order_item_id_unique', 'primary key uniqueness', 'error', 'order_item_id duplicates are not allowed'),
    ('order_items', 'order_items_order_id_fk', 'referential integrity', 'error', 'order_id references shop_orders.order_id'),
    ('order_items', 'order_items_product_id_fk', 'referential integrity', 'error', 'product_id references products.product_id')
  ) AS t(entity, rule_id, rule_name, severity, details)
)
