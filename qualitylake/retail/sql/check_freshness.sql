SELECT 'shop_orders' AS entity, 'shop_orders_order_date_freshness' AS rule_id, 'freshness check' AS rule_name,
       'warning' AS severity, latest AS latest_order_date,
       CASE WHEN coalesce(latest < DATE '2026-06-28', false) THEN 'fail' ELSE 'pass' END AS status,
       CAST(CASE WHEN coalesce(latest < DATE '2026-06-28', false) THEN 1 ELSE 0 END AS BIGINT) AS failed_records,
       CAST(1 AS BIGINT) AS total_records, 'Latest order_date should be within 3 days' AS details
FROM (SELECT max(order_date) AS latest, count(*) AS n FROM shop_orders)
WHERE n > 0
