SELECT order_item_id, order_id, product_id, quantity, unit_price, 'run-0001' AS run_id FROM order_items
