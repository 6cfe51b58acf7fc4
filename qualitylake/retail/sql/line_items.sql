-- uses: validated_rows
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
       CAST(i.quantity AS DOUBLE) * i.unit_price AS line_revenue,
       o.customer_id, o.store_id, o.channel, o.order_status, o.order_date, p.category, s.region
FROM oi_ok i
JOIN so_ok o ON i.order_id = o.order_id
LEFT JOIN pr_ok p ON i.product_id = p.product_id
LEFT JOIN st_ok s ON o.store_id = s.store_id
