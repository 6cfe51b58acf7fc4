-- uses: validated_rows
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_customers, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / CAST(cohort_customers AS DOUBLE) AS retention,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM (
  SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM (
    SELECT customer_id, amount, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM revenue_lines
  )
)
GROUP BY cohort_month, month, cohort_customers
