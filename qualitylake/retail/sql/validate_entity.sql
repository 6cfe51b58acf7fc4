-- uses: first_pass_violations
SELECT record_id, rule_id, rule_name, severity, rejection_reason
FROM first_pass_violations
WHERE entity = 'shop_orders'
