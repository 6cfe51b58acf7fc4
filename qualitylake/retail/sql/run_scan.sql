SELECT *, 'run-0001' AS run_id FROM shop_orders
