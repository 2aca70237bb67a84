-- uses: collected_rows AS arrived, typed_bars
SELECT * FROM typed_bars
