-- uses: validated_rows, orphan_violations
SELECT entity, record_id, rule_id, 'silver referential integrity' AS rule_name, 'error' AS severity,
       rejection_reason, 'silver' AS source_layer
FROM orphan_violations
