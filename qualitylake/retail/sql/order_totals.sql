-- uses: validated_rows
SELECT order_id, CAST(sum(amount) AS DOUBLE) AS order_revenue
FROM revenue_lines
GROUP BY order_id
