"""DataFrame-to-DataFrame jobs over ledger tables."""
