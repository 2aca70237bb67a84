SELECT * REPLACE ('all' AS account) FROM portfolio
