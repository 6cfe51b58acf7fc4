-- uses: validated_rows, first_pass_violations, orphan_violations
-- partial: the payload, position and time are checked by the quarantine tests
SELECT 'run-0001' AS run_id, entity, record_id, rule_id, rule_name, severity, rejection_reason, 'raw' AS source_layer
FROM first_pass_violations
UNION ALL
SELECT 'run-0001', entity, record_id, rule_id, 'silver referential integrity', 'error', rejection_reason, 'silver'
FROM orphan_violations
