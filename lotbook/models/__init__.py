"""Models trained on the ledger and the price history."""
