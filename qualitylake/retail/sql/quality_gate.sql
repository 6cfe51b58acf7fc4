-- uses: validated_rows
SELECT CASE WHEN rate <= 0.12 THEN 'pass' ELSE 'fail' END AS status, rate <= 0.12 AS passed, rate AS invalid_rate,
       0.12 AS max_invalid_rate, total AS total_records, total - ok AS invalid_records
FROM (
  SELECT CAST(total AS BIGINT) AS total, CAST(ok AS BIGINT) AS ok,
         coalesce(CAST(total - ok AS DOUBLE) / nullif(total, 0), 0.0) AS rate
  FROM (
    SELECT (SELECT count(*) FROM channels) + (SELECT count(*) FROM customers) + (SELECT count(*) FROM products)
           + (SELECT count(*) FROM stores) + (SELECT count(*) FROM shop_orders) + (SELECT count(*) FROM order_items) AS total,
           (SELECT count(*) FROM ch_ok) + (SELECT count(*) FROM cu_ok) + (SELECT count(*) FROM pr_ok)
           + (SELECT count(*) FROM st_ok) + (SELECT count(*) FROM so_ok) + (SELECT count(*) FROM oi_ok) AS ok
  )
)
