"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.sources.workspace import checkpointed

# Largest key frame broadcast to every executor, in rows. Key rows here are
# (user, set_cid) pairs of about 120 bytes, so the limit keeps a broadcast
# near 30 MB; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 250_000


def keep_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Store a derived key frame and mark it for broadcast when it has at most ``max_rows`` rows.

    Returns the frame (broadcast-hinted when small) and whether it was small.
    The frame is checkpointed to the shared folder, so the count and the
    later joins read the stored rows, which also survive lost executors.
    Beyond the limit the frame is joined by a shuffle, where adaptive
    execution can still split skewed partitions.
    """
    kept = checkpointed(df)
    small = kept.count() <= max_rows
    return (F.broadcast(kept) if small else kept), small
