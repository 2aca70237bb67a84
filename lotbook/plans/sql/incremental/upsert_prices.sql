-- uses: daily_bars, feed_rows AS arrived, typed_bars
WITH opening AS (
    SELECT symbol, bar_date, open_price, high_price, low_price, close_price, adj_close, volume FROM daily_bars
),
changed AS (SELECT * FROM typed_bars EXCEPT SELECT * FROM opening)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN opening USING (symbol, bar_date)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN opening USING (symbol, bar_date)
UNION ALL
SELECT *, 'unchanged' FROM opening ANTI JOIN changed USING (symbol, bar_date)
