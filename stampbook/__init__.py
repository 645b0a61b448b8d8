"""stampbook: a provenance ledger kept as Spark tables.

Rows of any DataFrame are stamped with deterministic content identifiers
(CIDs), committed to a timestamped ledger of sets and objects, and the whole
ledger is then queried in bulk: receipt lookups, completeness audits with
wrap-around 256-bit sums, point-in-time reads and reverse set matching.

Layout:
  functions/  column-level building blocks (hashing, 256-bit sums, codecs)
  sources/    fixed-schema readers and writers for ledger tables and documents
  operators/  DataFrame-to-DataFrame jobs (lookups, audits, matching, PIT)
  plans/      named jobs over a folder of ledger tables
  streaming/  Structured Streaming ingest and running sums
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
