-- uses: validated_rows
SELECT channel, description, 'run-0001' AS run_id FROM ch_ok
