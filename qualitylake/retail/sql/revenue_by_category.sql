-- uses: validated_rows
SELECT category, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM revenue_lines
GROUP BY category
