-- uses: validated_rows
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity AS DOUBLE) * unit_price AS line_revenue,
       customer_id, store_id, channel, order_status, order_date, category, region
FROM revenue_lines
