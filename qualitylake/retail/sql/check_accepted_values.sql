-- uses: first_pass_violations
SELECT entity, record_id, rule_id, rule_name, rejection_reason
FROM first_pass_violations
WHERE kind_key LIKE '%:accepted_values'
