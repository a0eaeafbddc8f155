"""Column expressions used by the jobs: numeric, date and text helpers."""
