"""The business jobs, one module per domain."""
