-- The first-pass rules behind every orphaned order and order line, each once.
broken AS (SELECT DISTINCT entity, record_id, rule_id FROM first_pass_violations),
lost_orders AS (SELECT o.* FROM shop_orders o WHERE order_id IN (SELECT record_id FROM orphan_violations WHERE entity = 'shop_orders')),
order_causes AS (
  SELECT o.order_id, b.entity, b.rule_id FROM lost_orders o JOIN broken b ON b.entity = 'customers' AND b.record_id = o.customer_id
  UNION SELECT o.order_id, b.entity, b.rule_id FROM lost_orders o JOIN broken b ON b.entity = 'stores' AND b.record_id = o.store_id
  UNION SELECT o.order_id, b.entity, b.rule_id FROM lost_orders o JOIN broken b ON b.entity = 'channels' AND b.record_id = o.channel
),
lost_items AS (SELECT i.* FROM order_items i WHERE order_item_id IN (SELECT record_id FROM orphan_violations WHERE entity = 'order_items')),
item_causes AS (
  SELECT i.order_item_id, b.entity, b.rule_id FROM lost_items i JOIN broken b ON b.entity = 'products' AND b.record_id = i.product_id
  UNION SELECT i.order_item_id, b.entity, b.rule_id FROM lost_items i JOIN broken b ON b.entity = 'shop_orders' AND b.record_id = i.order_id
  UNION SELECT i.order_item_id, c.entity, c.rule_id FROM lost_items i JOIN order_causes c ON c.order_id = i.order_id
)
