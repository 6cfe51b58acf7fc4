-- uses: validated_rows
SELECT entity, record_id, rule_id, 'silver referential integrity' AS rule_name, 'error' AS severity,
       rejection_reason, 'silver' AS source_layer
FROM (
  SELECT 'shop_orders' AS entity, CAST(order_id AS VARCHAR) AS record_id, 'shop_orders_customer_id_silver_fk' AS rule_id,
         'customer_id did not survive validation in customers' AS rejection_reason
  FROM so_first WHERE NOT bad AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cu_first WHERE NOT bad)
  UNION ALL
  SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'shop_orders_store_id_silver_fk', 'store_id did not survive validation in stores'
  FROM so_first WHERE NOT bad AND store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM st_first WHERE NOT bad)
  UNION ALL
  SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_items_order_id_silver_fk', 'order_id did not survive validation in shop_orders'
  FROM oi_first WHERE NOT bad AND order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM so_first WHERE NOT bad)
  UNION ALL
  SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_items_product_id_silver_fk', 'product_id did not survive validation in products'
  FROM oi_first WHERE NOT bad AND product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pr_first WHERE NOT bad)
)
