-- uses: validated_rows
SELECT product_id, category, base_price, is_active, 'run-0001' AS run_id FROM pr_ok
