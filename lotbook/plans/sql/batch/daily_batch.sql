-- uses: refreshed_portfolio AS portfolio, refreshed_prices AS prices, portfolio_metrics
SELECT * FROM portfolio_metrics
