-- uses: validated_rows, first_pass_violations, orphan_violations, orphan_causes
SELECT f.entity, f.rule_id, f.failed_records, coalesce(o.n, 0) + coalesce(i.n, 0) AS orphaned_records,
       coalesce(i.value, 0.0) AS orphaned_value
FROM (SELECT entity, rule_id, count(*) AS failed_records FROM first_pass_violations GROUP BY ALL) f
LEFT JOIN (SELECT entity, rule_id, count(*) AS n FROM order_causes GROUP BY ALL) o USING (entity, rule_id)
LEFT JOIN (
  SELECT c.entity, c.rule_id, count(*) AS n, CAST(sum(i.quantity * CAST(i.unit_price AS DECIMAL(18, 6))) AS DOUBLE) AS value
  FROM item_causes c JOIN lost_items i USING (order_item_id) GROUP BY ALL
) i USING (entity, rule_id)
