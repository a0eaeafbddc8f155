"""Structured Streaming jobs over ledger postings, daily sales and the call log."""
