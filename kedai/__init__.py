"""kedai: retail-operations analytics on Spark DataFrames.

The library repairs inventory ledgers, reports current stock and its value,
ranks vendors by net purchase cost, builds outlet scorecards, prepares and
dispatches member reminders, and exports, verifies and refreshes tables.

Layout:

- ``kedai.sources``   declared table schemas, loading, versioned writes
- ``kedai.functions`` column expressions (money rounding, dates, text, JSON)
- ``kedai.operators`` reusable DataFrame operators (running balance,
  latest-per-key, code re-mapping, keyed update, multiset comparison)
- ``kedai.plans``     the business jobs, one module per domain
- ``kedai.streaming`` Structured Streaming versions of the ledger, sales and
  call-log jobs

Every job is a function from DataFrames to a DataFrame; the ``*_job``
functions of ``kedai.plans`` and ``kedai.streaming`` take
``(spark, root)`` and load the tables from ``root`` first.
"""

__version__ = "0.1.0"
