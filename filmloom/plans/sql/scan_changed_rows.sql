-- uses: changed_rows
SELECT * EXCLUDE (state_key) FROM changed_rows
