-- uses: lot_purchases, lot_sales
SELECT * FROM lot_purchases NATURAL LEFT JOIN lot_sales
