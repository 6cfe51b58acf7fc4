-- Validated retail rows as plain SQL, written independently of the DataFrame
-- code so the two can be compared.  Judged on as-of day 2026-07-01.
-- Each *_first CTE marks rows breaking a first-pass rule; each *_ok CTE keeps
-- rows that also survive the transitive cascade.
ch_first AS (
  SELECT *, (
      channel IS NULL OR description IS NULL
      OR coalesce(channel NOT IN ('web', 'mobile', 'marketplace', 'store'), false)
      OR (channel IS NOT NULL AND count(*) OVER (PARTITION BY channel) > 1)
    ) AS bad
  FROM channels
),
cu_first AS (
  SELECT *, (
      customer_id IS NULL OR segment IS NULL OR region IS NULL OR created_at IS NULL OR is_active IS NULL
      OR coalesce(segment NOT IN ('consumer', 'corporate', 'home_office'), false)
      OR coalesce(region NOT IN ('north', 'central', 'south', 'online'), false)
      OR coalesce(created_at > DATE '2026-07-01', false)
      OR (customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1)
    ) AS bad
  FROM customers
),
pr_first AS (
  SELECT *, (
      product_id IS NULL OR category IS NULL OR base_price IS NULL OR is_active IS NULL
      OR coalesce(category NOT IN ('electronics', 'grocery', 'apparel', 'home', 'sports', 'beauty'), false)
      OR coalesce(base_price < 0.01, false) OR coalesce(base_price > 5000.0 OR isnan(base_price), false)
      OR (product_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id) > 1)
    ) AS bad
  FROM products
),
st_first AS (
  SELECT *, (
      store_id IS NULL OR region IS NULL OR store_type IS NULL
      OR coalesce(region NOT IN ('north', 'central', 'south', 'online'), false)
      OR coalesce(store_type NOT IN ('flagship', 'outlet', 'fulfillment', 'online'), false)
      OR (store_id IS NOT NULL AND count(*) OVER (PARTITION BY store_id) > 1)
    ) AS bad
  FROM stores
),
so_first AS (
  SELECT *, (
      order_id IS NULL OR customer_id IS NULL OR store_id IS NULL OR channel IS NULL
      OR order_status IS NULL OR order_date IS NULL OR created_at IS NULL
      OR coalesce(channel NOT IN ('web', 'mobile', 'marketplace', 'store'), false)
      OR coalesce(order_status NOT IN ('created', 'paid', 'shipped', 'cancelled', 'refunded'), false)
      OR coalesce(order_date > DATE '2026-07-01', false)
      OR coalesce(CAST(created_at AS DATE) > DATE '2026-07-01', false)
      OR (order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1)
      OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
      OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
      OR (channel IS NOT NULL AND channel NOT IN (SELECT channel FROM channels WHERE channel IS NOT NULL))
    ) AS bad
  FROM shop_orders
),
oi_first AS (
  SELECT *, (
      order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
      OR coalesce(quantity < 1, false) OR coalesce(quantity > 100, false)
      OR coalesce(unit_price < 0.01, false) OR coalesce(unit_price > 5000.0 OR isnan(unit_price), false)
      OR (order_item_id IS NOT NULL AND count(*) OVER (PARTITION BY order_item_id) > 1)
      OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
    ) AS bad
  FROM order_items
),
ch_ok AS (SELECT * EXCLUDE (bad) FROM ch_first WHERE NOT bad),
cu_ok AS (SELECT * EXCLUDE (bad) FROM cu_first WHERE NOT bad),
pr_ok AS (SELECT * EXCLUDE (bad) FROM pr_first WHERE NOT bad),
st_ok AS (SELECT * EXCLUDE (bad) FROM st_first WHERE NOT bad),
so_ok AS (
  SELECT * EXCLUDE (bad) FROM so_first
  WHERE NOT bad
    AND customer_id IN (SELECT customer_id FROM cu_ok)
    AND store_id IN (SELECT store_id FROM st_ok)
    AND channel IN (SELECT channel FROM ch_ok)
),
oi_ok AS (
  SELECT * EXCLUDE (bad) FROM oi_first
  WHERE NOT bad
    AND order_id IN (SELECT order_id FROM so_ok)
    AND product_id IN (SELECT product_id FROM pr_ok)
),
revenue_lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         i.quantity * CAST(i.unit_price AS DECIMAL(18, 2)) AS amount,
         o.customer_id, o.store_id, o.channel, o.order_status, o.order_date,
         p.category, s.region
  FROM oi_ok i
  JOIN so_ok o ON i.order_id = o.order_id
  LEFT JOIN pr_ok p ON i.product_id = p.product_id
  LEFT JOIN st_ok s ON o.store_id = s.store_id
  WHERE o.order_status IN ('paid', 'shipped')
)
