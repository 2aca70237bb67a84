-- uses: collected_rows
SELECT * EXCLUDE (is_index) FROM collected_rows
