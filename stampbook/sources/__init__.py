"""Fixed-schema readers and writers for ledger tables, receipts and documents."""
