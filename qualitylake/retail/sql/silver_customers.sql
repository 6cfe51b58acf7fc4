-- uses: validated_rows
SELECT customer_id, segment, region, created_at, is_active, 'run-0001' AS run_id FROM cu_ok
