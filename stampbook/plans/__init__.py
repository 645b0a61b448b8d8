"""Named jobs over a folder of ledger tables.

Each job takes ``(spark, base)`` where ``base`` is a folder holding the ledger
tables as ``<name>.parquet`` and returns the result DataFrame; nothing is
collected. Jobs with side effects (appends, audit logs, quarantine tables)
have a separate writer in the operator modules; the jobs here compute what
those writers would write.
"""
