"""Models trained on trip and transaction data."""
