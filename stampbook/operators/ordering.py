"""Order-dependent results computed without one task per group.

A plain ``row_number() over (partition by user order by ts)`` sends every row
of a user to one task; with one user holding a large share of the ledger that
task holds the same share of the data. The helpers here split each group into
ordered buckets (a monotone function of the sort key, e.g. the minute of the
timestamp): per-bucket totals are a partial aggregate, offsets are a running
sum over the few bucket rows of a group, and the per-row work is a window over
(group, bucket) only. First/last-by-order values use ``min``/``max`` of a
struct, which aggregate partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width for millisecond timestamps: one minute.
MINUTE_MS = 60_000


def time_bucket(ts_ms: Column, width_ms: int = MINUTE_MS) -> Column:
    """Bucket of an epoch-millisecond column; monotone in the timestamp."""
    return F.floor(ts_ms / F.lit(width_ms)).cast("bigint")


def value_bucket(value: Column, width: int = 1024) -> Column:
    """Bucket of an integer ordering column such as an append sequence."""
    return F.floor(value / F.lit(width)).cast("bigint")


def _keys(group_cols: Sequence[str]) -> list[str]:
    return [*group_cols, "_bucket"]


def _bucket_offsets(
    b: DataFrame, group_cols: Sequence[str], sums: dict[str, Column], largest: dict[str, Column] | None = None
) -> DataFrame:
    keys, largest = _keys(group_cols), largest or {}
    per_bucket = b.groupBy(*keys).agg(
        *[F.sum(c).alias(f"_bt_{n}") for n, c in sums.items()], *[F.max(c).alias(n) for n, c in largest.items()])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *keys, *[F.coalesce(F.sum(f"_bt_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums],
        *[F.max(n).over(Window.partitionBy(*group_cols)).alias(n) for n in largest],
    )


def position_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: Column,
    name: str = "seq",
    largest: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group by ``order_cols``.

    ``bucket`` must be non-decreasing in the order and ``order_cols`` must be a
    total order within a group (end it with a unique column). ``largest`` adds
    columns with the largest value of others in the group (name -> value).
    """
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, group_cols, {"n": F.lit(1)}, largest)
    inner = Window.partitionBy(*_keys(group_cols)).orderBy(*order_cols)
    return (
        b.join(offsets, _keys(group_cols))
        .withColumn(name, F.col("_off_n") + F.row_number().over(inner))
        .drop("_bucket", "_off_n")
    )


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add one inclusive running-sum column per entry of ``sums`` (name -> value expression)."""
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, group_cols, sums)
    inner = (
        Window.partitionBy(*_keys(group_cols))
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = b.join(offsets, _keys(group_cols))
    for n, c in sums.items():
        out = out.withColumn(n, F.col(f"_off_{n}") + F.sum(c).over(inner))
    return out.drop("_bucket", *[f"_off_{n}" for n in sums])


def pick_by(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    largest: bool,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per group with ``value_cols`` of the row that is first (or last) by ``order_cols``.

    Uses ``min``/``max`` over a struct led by the order keys: an algebraic
    aggregate with map-side partials, so hot groups never gather in one task.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    packed = F.struct(
        *[e.alias(f"_o{i}") for i, e in enumerate(order_exprs)], *[F.col(c) for c in value_cols]
    )
    chosen = (F.max if largest else F.min)(packed).alias("_pick")
    agg = df.groupBy(*group_cols).agg(chosen, *extra_aggs)
    return agg.select(*group_cols, *[F.col(f"_pick.{c}").alias(c) for c in value_cols],
                      *[a for a in agg.columns if a not in (*group_cols, "_pick")])


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (``name`` holds the rank).

    ``row_number() <= n`` with a literal n lets Spark insert a partial
    window-group limit before the shuffle, so at most n rows per group and map
    partition cross the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
