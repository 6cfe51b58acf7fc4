-- uses: validated_rows
SELECT store_id, region, store_type, 'run-0001' AS run_id FROM st_ok
