"""DuckDB SQL stating what some jobs return, over the ledger tables registered as views.

One file per job under ``sql/``, named after the job. Jobs that need SHA3 or
exact 256-bit arithmetic have no SQL here; their tests compare with
``hashlib`` and Python integers instead.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Jobs whose final result is by definition that of another job (streams end equal to their batch job).
SAME_RESULT_AS = {
    "stream_ingest_receipts": "ingest_chain_receipts",
    "stream_set_object_sums": "set_object_cid_sums",
}


def reference_sql() -> dict[str, str]:
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname)) as fh:
                out[fname[:-4]] = fh.read()
    for job, same in SAME_RESULT_AS.items():
        if same in out:
            out[job] = out[same]
    return out
