-- uses: validated_rows
SELECT order_id, customer_id, store_id, channel, order_status, order_date, created_at, 'run-0001' AS run_id FROM so_ok
