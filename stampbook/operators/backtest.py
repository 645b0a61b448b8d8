"""Backtests with memory: a user's function sees each record once and keeps a state of its own.

Time is cut into steps. A step reads the records that become visible in it and
the states that the step before saved, and runs the function for every dataset
and time, in order. Rows and states of a step are stored together before the
next one starts, so a run that was stopped goes on where it was.
"""

from __future__ import annotations

import math
import os
import pickle
from collections.abc import Callable
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.pit import Grid, visible_records
from stampbook.sources import journal

# Simulation times of a step.
STEP_TIMES = 200

# Gets the time (UTC), the records that became visible since the time before, in append order, and the state that it
# returned last (None at first); returns rows (or None) and the new state, which must be picklable.
Strategy = Callable[[pd.Timestamp, pd.DataFrame, Any], tuple[pd.DataFrame | None, Any]]


def run_backtest(
    records: DataFrame, grid: Grid, payload: list[str], fn: Strategy, schema: str, folder: str, step_times: int = STEP_TIMES,
    every_time: bool = False,
) -> DataFrame:
    """What ``fn`` returns for each dataset over the times of ``grid``: sim_t, dataset and the columns of ``schema``.

    ``fn`` gets seq, ts and ``payload`` of the new records. It is called at the
    times that bring a dataset new records, or with ``every_time`` at all times
    from its first record on. Records without a time are never visible, exact
    copies count once. Steps are kept under ``folder``: a further run with the
    same folder, records and function only adds what is missing.
    """
    spark = records.sparkSession
    rows = visible_records(records, grid).select("dataset", F.col("_k0").alias("k"), "seq", F.col("record_ts").alias("ts"), *payload)
    columns = [c.strip().split()[0] for c in schema.split(",")]
    stored_schema = f"dataset string, k int, state binary, {schema}"
    steps = math.ceil(grid.size / step_times)
    done = journal.entries(spark, folder)

    def read(step: int) -> DataFrame:
        return spark.read.schema(stored_schema).parquet(os.path.join(folder, done[str(step)]))

    def step_of(first: int, last: int):
        def run(new: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
            dataset = (new if len(new) else before)["dataset"].iloc[0]
            state = pickle.loads(before["state"].iloc[0]) if len(before) else None
            at = {k: part for k, part in new.sort_values(["k", "seq"]).groupby("k")}
            start = first if len(before) else min(at)
            out = []
            for k in range(start, last + 1) if every_time else sorted(at):
                shown = at[k] if k in at else new.iloc[:0]
                found, state = fn(pd.Timestamp(grid.times_us[k], unit="us", tz="UTC"), shown.drop(columns=["dataset", "k"]), state)
                if found is not None and len(found):
                    out.append(found[columns].assign(k=k))
            out.append(pd.DataFrame({"state": [pickle.dumps(state)]}))
            return pd.concat(out, ignore_index=True).assign(dataset=dataset).reindex(columns=["dataset", "k", "state", *columns])

        return run

    for step in range(steps):
        if str(step) in done:
            continue
        first, last = step * step_times, min((step + 1) * step_times, grid.size) - 1
        before = read(step - 1).where("state is not null").select("dataset", "state") if step else spark.createDataFrame([], "dataset string, state binary")
        new = rows.where(F.col("k").between(first, last))
        found = new.groupBy("dataset").cogroup(before.groupBy("dataset")).applyInPandas(step_of(first, last), stored_schema)
        done[str(step)] = journal.write_part(found, folder, [str(step)])
    found = reduce(DataFrame.unionByName, [read(step) for step in range(steps)]).where("state is null")
    return found.select(grid.time_at(F.col("k")).alias("sim_t"), "dataset", *columns)


def turnover(t: pd.Timestamp, new: pd.DataFrame, state: tuple | None) -> tuple[pd.DataFrame | None, tuple | None]:
    """The change of weights whenever another portfolio comes into force: the one with the highest seq shown so far.

    Portfolios that are null or hold a null, NaN or infinite part are ignored.
    The state is the seq and weights in force, and the turnover so far.
    """
    seq, weights, total = state or (-1, {}, 0.0)
    for next_seq, portfolio in zip(reversed(new["seq"].tolist()), reversed(new["portfolio"].tolist()), strict=True):
        if next_seq <= seq:
            break
        if portfolio is None or any(e is None or e["id"] is None or e["weight"] is None or not math.isfinite(e["weight"]) for e in portfolio):
            continue
        held: dict[str, float] = {}
        for e in portfolio:
            held[e["id"]] = held.get(e["id"], 0.0) + e["weight"]
        changed = math.fsum(abs(held.get(s, 0.0) - weights.get(s, 0.0)) for s in held.keys() | weights.keys())
        row = pd.DataFrame({"seq": [next_seq], "turnover": [changed], "total_turnover": [total + changed]})
        return row, (next_seq, held, total + changed)
    return None, (seq, weights, total)
