-- uses: feed_rows, first_purchase
SELECT feed_rows.*
FROM feed_rows LEFT JOIN first_purchase USING (symbol)
WHERE bar_date >= if(is_index, DATE '2019-01-30', first_purchase_date)
