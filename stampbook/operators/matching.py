"""Reverse lookup: which committed sets best match each list of (CID, time) criteria.

Everything is batched over ``criteria_id``: one job answers every list.
Criteria are small per list, so they are joined to the ledger on the object
CID (the ledger side is pre-aggregated and only rows whose CID is wanted are
kept); candidate sets are capped at five per list, and only the first few
elements of each candidate set are ever moved, chosen by a window limit that
Spark applies partially before the shuffle. Sets are (user, set_cid) exactly
as stored, merged across chains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.functions.editscript import edit_script_column
from stampbook.operators.joins import keep_small
from stampbook.operators.ordering import position_in_group, time_bucket, top_n_per_group
from stampbook.sources.workspace import checkpointed

MAX_CANDIDATES = 5
MAX_MATCHES = 5
# Lists shorter than this are matched with zero tolerance.
MIN_SIZE_FOR_TOLERANCE = 5
# A CID held by more sets than this is common: fuzzy search ranks its sets once per combination of common CIDs.
# Any value gives the same candidates; a lower one looks at fewer sets for each list.
COMMON_CID_SETS = 100
# Sets of a CID that head search looks at before it goes through all of them. Any value gives the same candidates.
FIRST_SETS = 1000

SET_KEY = ["user", "set_cid"]
MATCH_COLUMNS = [
    "criteria_id", "rank", "set_cid", "user", "last_matching_element_timestamp", "is_full_match",
    "data_freshness_timestamp",
]


def clean_criteria(criteria: DataFrame) -> DataFrame:
    """One row per (criteria_id, pos) with ``i`` = 0-based index by (timestamp, pos) and list size ``n``."""
    c = criteria.dropDuplicates(["criteria_id", "pos"])
    w = Window.partitionBy("criteria_id").orderBy("timestamp", "pos")
    wn = Window.partitionBy("criteria_id")
    return c.withColumn("i", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(wn))


def check_tolerance(tolerance: float) -> float:
    """The tolerance as a float; it must lie in [0, 1]."""
    value = float(tolerance)
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"tolerance must be between 0 and 1, got {tolerance}")
    return value


def tolerance_terms(n: Column, tolerance: float) -> tuple[Column, Column]:
    """(required matching rows, allowed edits) for a list of size n, in double precision."""
    tolerance = check_tolerance(tolerance)
    t = F.when(n < MIN_SIZE_FOR_TOLERANCE, F.lit(0.0)).otherwise(F.lit(float(tolerance)))
    need = F.ceil(n.cast("double") * (F.lit(1.0) - t))
    return F.greatest(F.lit(1).cast("bigint"), need), (n - need)


def criteria_index(criteria: DataFrame, set_objects: DataFrame) -> DataFrame:
    """Rows of each set for each criteria CID: object_cid, user, set_cid, ``_rows``. Every candidate search reads it."""
    cids = criteria.select("object_cid").distinct()
    rows = set_objects.join(cids, "object_cid", "left_semi")
    return checkpointed(rows.groupBy("object_cid", *SET_KEY).agg(F.count(F.lit(1)).alias("_rows")))


def _signatures(crit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(criteria_id -> ``_sig``, ``_sig`` -> object_cid) from distinct (criteria_id, object_cid) pairs.

    A list's signature is the digest of its sorted distinct CIDs. Candidate
    search depends only on them, so lists that share one (often lists of very
    common CIDs) are searched once and the result is attached to each of them.
    """
    lists = _digests(crit, "criteria_id", "_sig")
    return lists.select("criteria_id", "_sig"), _members(lists, "_sig")


def _digests(cids: DataFrame, key: str, name: str) -> DataFrame:
    """For each ``key`` the digest ``name`` of its distinct CIDs, and the CIDs."""
    sorted_cids = cids.groupBy(key).agg(F.array_sort(F.collect_list("object_cid")).alias("_cids"))
    return sorted_cids.withColumn(name, F.unhex(F.sha2(F.to_json("_cids"), 256)))


def _members(digests: DataFrame, name: str) -> DataFrame:
    """The CIDs behind each distinct digest, one row for each."""
    return digests.select(name, "_cids").dropDuplicates([name]).select(name, F.explode("_cids").alias("object_cid"))


def head_candidates(
    criteria: DataFrame, set_objects: DataFrame, limit: int = MAX_CANDIDATES, index: DataFrame | None = None,
    first_sets: int = FIRST_SETS,
) -> DataFrame:
    """Up to ``limit`` sets per list, by (user, set_cid), holding every distinct criteria CID.

    The search runs once per distinct CID signature. Candidates are seeded
    from the signature's rarest CID (fewest sets holding it), so a list that
    mixes very common and rare CIDs only looks at the sets of the rare one.
    Each seed set is then probed for the other CIDs with an equi join on
    (object_cid, user, set_cid), which spreads evenly however common a CID is.
    The first ``first_sets`` sets of a CID are looked at first; only signatures
    that find fewer than ``limit`` sets there go through all sets of their CID.
    ``index`` is a ``criteria_index`` that covers the criteria.
    """
    crit = criteria.select("criteria_id", "object_cid").distinct()
    lists, sig_cids = _signatures(crit)
    index = (criteria_index(crit, set_objects) if index is None else index).select("object_cid", *SET_KEY)
    spread = index.groupBy("object_cid").agg(F.count(F.lit(1)).alias("_sets"))
    per_sig = sig_cids.join(spread, "object_cid", "left").groupBy("_sig").agg(
        F.min(F.struct(F.coalesce(F.col("_sets"), F.lit(0)).alias("n"), F.col("object_cid"))).alias("_seed"),
        F.count(F.lit(1)).alias("_k"),
    )
    # A CID held by no set leaves the signature without candidates.
    seeds = checkpointed(per_sig.where(F.col("_seed.n") > 0).select("_sig", "_seed.n", "_seed.object_cid", "_k"))

    def holders(seeds: DataFrame, sets: DataFrame) -> DataFrame:
        cands = seeds.join(sets, "object_cid").select("_sig", *SET_KEY, "_k")
        probes = cands.join(sig_cids, "_sig").join(index, ["object_cid", *SET_KEY], "left_semi")
        full = probes.groupBy("_sig", *SET_KEY, "_k").agg(F.count(F.lit(1)).alias("_hits"))
        return top_n_per_group(full.where(F.col("_hits") == F.col("_k")), ["_sig"], SET_KEY, limit, "cand_pos")

    top = checkpointed(holders(seeds, top_n_per_group(index, ["object_cid"], SET_KEY, first_sets, "_p").drop("_p")))
    found = top.where(F.col("cand_pos") == limit)
    rest = checkpointed(seeds.where(F.col("n") > first_sets).join(found, "_sig", "left_anti"))
    if not rest.isEmpty():
        top = top.join(rest, "_sig", "left_anti").unionByName(holders(rest, index))
    out = lists.join(top, "_sig")
    return out.select("criteria_id", *SET_KEY, F.col("cand_pos").cast("int"))


def _unlike_sets(index: DataFrame, limit: int) -> DataFrame:
    """``index`` without sets that hold the same CIDs equally often as ``limit`` sets before them do; ``_all`` = a set's rows."""
    content = F.array_sort(F.collect_list(F.struct("object_cid", "_rows")))
    alike = index.groupBy(*SET_KEY).agg(F.sha2(F.to_json(content), 256).alias("_content"), F.sum("_rows").alias("_all"))
    first = top_n_per_group(alike, ["_content"], SET_KEY, limit, "_r").select(*SET_KEY, "_all")
    return index.join(first, SET_KEY)


def _largest_of(pairs: DataFrame, groups: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """Of the given pairs (_group, user, set_cid), the ``limit`` with the most rows ``_n`` in each group's CIDs; ``_r`` = place."""
    rows = pairs.distinct().join(groups, "_group").join(index, ["object_cid", *SET_KEY])
    sums = rows.groupBy("_group", *SET_KEY).agg(F.sum("_rows").alias("_n"))
    return top_n_per_group(sums, ["_group"], [F.col("_n").desc(), *SET_KEY], limit, "_r")


def contenders(groups: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """Pairs (_group, user, set_cid) that include the ``limit`` sets with the most rows in each group (_group, object_cid) of CIDs.

    The largest holders of its single CIDs show how many rows a group's best
    sets have at least. Any set with as many has an equal share of them in one
    of the CIDs, so only sets with such a share contend. They are found by the
    number of binary digits of their rows.
    """
    largest = checkpointed(top_n_per_group(
        index, ["object_cid"], [F.col("_rows").desc(), F.col("_all").desc(), *SET_KEY], limit, "_r"))
    tried = groups.join(largest, "object_cid").select("_group", *SET_KEY)
    reached = _largest_of(tried, groups, index, limit).where(F.col("_r") == limit).select("_group", "_n")
    sizes = groups.groupBy("_group").agg(F.count(F.lit(1)).alias("_k")).join(reached, "_group", "left")
    share = F.ceil(F.coalesce("_n", F.lit(1)) / F.col("_k")).alias("_share")
    most = largest.where(F.col("_r") == 1).select("object_cid", F.col("_rows").alias("_most"))
    shares = groups.join(sizes.select("_group", share), "_group").join(most, "object_cid").where("_most >= _share")
    digits = F.explode(F.sequence(F.length(F.bin("_share")), F.length(F.bin("_most")))).alias("_digits")
    near = shares.select("_group", "object_cid", "_share", digits).join(
        index.withColumn("_digits", F.length(F.bin("_rows"))), ["object_cid", "_digits"])
    return near.where("_rows >= _share").select("_group", *SET_KEY).distinct()


def _largest_holders(groups: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` sets with the most rows in each group of CIDs, ties by (user, set_cid): _group, user, set_cid, ``_n``."""
    index = checkpointed(_unlike_sets(index, limit))
    return _largest_of(contenders(groups, index, limit), groups, index, limit).drop("_r")


def fuzzy_candidates(
    criteria: DataFrame, set_objects: DataFrame, tolerance: float = 0.2, limit: int = MAX_CANDIDATES,
    common_sets: int = COMMON_CID_SETS, index: DataFrame | None = None,
) -> DataFrame:
    """Up to ``limit`` sets per list holding at least the required number of rows with a criteria CID.

    A set's count depends only on the list's distinct CIDs, so the search runs
    once per distinct signature and is attached to each list. A CID held by
    more than ``common_sets`` sets is common. Sets holding a rare CID of a
    signature are few and all counted. For the common CIDs, only the top
    ``limit`` sets by their rows in the signature's common CIDs are kept,
    computed once per distinct combination of common CIDs: a set holding none
    of the rare CIDs can only be among a signature's top sets if it is among
    those, because every set ranked above it by common rows has at least as
    many rows in total. Rows in common CIDs of the sets that hold a rare one
    are found by a probe on (object_cid, user, set_cid), so no join pairs every
    signature with every set of a common CID.
    """
    c = clean_criteria(criteria)
    sizes = c.groupBy("criteria_id").agg(F.count(F.lit(1)).alias("n"))
    required, _ = tolerance_terms(F.col("n"), tolerance)
    crit = c.select("criteria_id", "object_cid").distinct()
    lists, sig_cids = _signatures(crit)
    per_cid = criteria_index(crit, set_objects) if index is None else index
    n_sets = per_cid.groupBy("object_cid").agg((F.count(F.lit(1)) > common_sets).alias("_is_common"))
    sig_cids = checkpointed(sig_cids.join(n_sets, "object_cid"))
    common = sig_cids.where("_is_common").select("_sig", "object_cid")
    common_index = per_cid.join(n_sets.where("_is_common").select("object_cid"), "object_cid", "left_semi")

    none = F.lit(0).cast("bigint")
    rare = sig_cids.where("not _is_common").join(per_cid, "object_cid").groupBy("_sig", *SET_KEY).agg(F.sum("_rows").alias("_rare"))
    probed = rare.join(common, "_sig").join(common_index, ["object_cid", *SET_KEY]).groupBy("_sig", *SET_KEY).agg(
        F.sum("_rows").alias("_common"))
    groups = _digests(common, "_sig", "_group")
    largest = _largest_holders(checkpointed(_members(groups, "_group")), common_index, limit)
    largest = groups.select("_sig", "_group").join(largest, "_group").select("_sig", *SET_KEY, F.col("_n").alias("_common"))
    # A set can be found both ways, with the same number of rows in common CIDs.
    parts = rare.withColumn("_common", none).unionByName(probed.unionByName(largest).withColumn("_rare", none))
    counts = parts.groupBy("_sig", *SET_KEY).agg((F.sum("_rare") + F.max("_common")).alias("count"))
    top = top_n_per_group(counts, ["_sig"], [F.col("count").desc(), *SET_KEY], limit, "cand_pos")
    out = lists.join(sizes.select("criteria_id", required.alias("_required")), "criteria_id").join(top, "_sig")
    return out.where(F.col("count") >= F.col("_required")).select(
        "criteria_id", *SET_KEY, "count", F.col("cand_pos").cast("int"))


def set_heads(set_objects: DataFrame, sets: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """(first ``length`` elements of each set with 0-based ``i``, per-set length and last element time)."""
    keys, _ = keep_small(sets.select(*SET_KEY).distinct())
    # Heads and lengths read the rows of the wanted sets, which are found in one pass over the ledger.
    rows = checkpointed(set_objects.join(keys, SET_KEY, "left_semi").select(*SET_KEY, "id", "object_cid", "timestamp"))
    heads = top_n_per_group(rows, SET_KEY, ["timestamp", "id"], max(int(length), 1), "_r")
    heads = heads.select(*SET_KEY, (F.col("_r") - 1).alias("i"), "object_cid", "timestamp")
    stats = rows.groupBy(*SET_KEY).agg(
        F.count(F.lit(1)).alias("set_length"), F.max(F.struct("timestamp", "id")).alias("_last")
    ).select(*SET_KEY, "set_length", F.col("_last.timestamp").alias("last_ts"))
    return heads, stats


def _max_int(df: DataFrame, expr: Column) -> int:
    """A single bounded scalar (largest list size term) used as a literal window limit."""
    value = df.agg(F.max(expr).alias("m")).first()["m"]
    return int(value or 0)


def head_matches(
    criteria: DataFrame, set_objects: DataFrame, freshness_ms: int, index: DataFrame | None = None
) -> DataFrame:
    """Sets whose first n elements equal the time-ordered list, ranked by total timestamp distance."""
    c = clean_criteria(criteria)
    # Candidates are at most five per list and feed two joins below.
    cands = checkpointed(head_candidates(criteria, set_objects, index=index))
    max_n = _max_int(c, F.col("n"))
    heads, stats = set_heads(set_objects, cands, max_n)
    crit = c.select("criteria_id", "i", "n", F.col("object_cid").alias("_c_cid"), F.col("timestamp").alias("_c_ts"))
    pairs = cands.join(crit, "criteria_id").join(
        heads.select(*SET_KEY, "i", F.col("object_cid").alias("_s_cid"), F.col("timestamp").alias("_s_ts")),
        [*SET_KEY, "i"], "left",
    )
    per_pair = pairs.groupBy("criteria_id", *SET_KEY, "n").agg(
        F.sum(F.when(F.col("_c_cid") == F.col("_s_cid"), 1).otherwise(0)).alias("_eq"),
        F.sum(F.abs(F.col("_c_ts") - F.col("_s_ts"))).alias("_d"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("_s_ts"))).alias("last_matching_element_timestamp"),
    )
    matched = per_pair.where(F.col("_eq") == F.col("n")).join(stats, SET_KEY)
    top = top_n_per_group(matched, ["criteria_id"], ["_d", *SET_KEY], MAX_MATCHES, "_r")
    worst = F.max("_d").over(Window.partitionBy("criteria_id"))
    ranked = top.withColumn(
        "rank", F.when(worst == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.col("_d").cast("double") / worst)
    )
    return ranked.select(
        "criteria_id", "rank", "set_cid", "user", "last_matching_element_timestamp",
        (F.col("set_length") == F.col("n")).alias("is_full_match"),
        F.lit(freshness_ms).cast("bigint").alias("data_freshness_timestamp"),
    )


def fuzzy_head_length(criteria: DataFrame, tolerance: float) -> int:
    """Elements of each candidate set needed for fuzzy ranking: max over lists of 2n + m."""
    sizes = criteria.dropDuplicates(["criteria_id", "pos"]).groupBy("criteria_id").agg(F.count(F.lit(1)).alias("n"))
    _, allowed = tolerance_terms(F.col("n"), tolerance)
    return _max_int(sizes, 2 * F.col("n") + allowed)


def _fuzzy_pairs(
    criteria: DataFrame, set_objects: DataFrame, tolerance: float, head_len: int | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    # At most five candidates per list; stored once for the joins below.
    cands = checkpointed(fuzzy_candidates(criteria, set_objects, tolerance, index=index))
    return _scripted_pairs(criteria, set_objects, cands, tolerance, head_len)


def _scripted_pairs(
    criteria: DataFrame, set_objects: DataFrame, cands: DataFrame, tolerance: float, head_len: int | None = None
) -> DataFrame:
    """Candidates (criteria_id, user, set_cid, any other columns) with ``_e`` = the edit script from the list to the set's head."""
    c = clean_criteria(criteria)
    _, allowed = tolerance_terms(F.col("n"), tolerance)
    lists = c.groupBy("criteria_id").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "pos", "object_cid"))).alias("_a"),
        F.count(F.lit(1)).alias("n"),
    ).select("criteria_id", F.col("_a.object_cid").alias("_a"), "n", allowed.alias("m"))
    # Heads long enough for the truncated sequence (n + m) and for the projected index (at most 2n + m - 1).
    if head_len is None:
        head_len = fuzzy_head_length(criteria, tolerance)
    heads, stats = set_heads(set_objects, cands, head_len)
    head_arrays = heads.groupBy(*SET_KEY).agg(
        F.array_sort(F.collect_list(F.struct("i", "object_cid", "timestamp"))).alias("_h")
    )
    pairs = cands.join(lists, "criteria_id").join(head_arrays, SET_KEY).join(stats, SET_KEY)
    pairs = pairs.withColumn("_b", F.slice(F.col("_h.object_cid"), 1, (F.col("n") + F.col("m")).cast("int")))
    return pairs.withColumn("_e", edit_script_column(F.col("_a"), F.col("_b")))


def edit_scripts(criteria: DataFrame, set_objects: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Edit script from each list's CIDs to each fuzzy candidate's truncated head."""
    pairs = _fuzzy_pairs(criteria, set_objects, tolerance)
    return pairs.select(
        "criteria_id", "user", "set_cid",
        F.col("_e.insertions").alias("insertions"), F.col("_e.deletions").alias("deletions"),
        F.col("_e.substitutions").alias("substitutions"), F.col("_e.distance").alias("distance"),
        F.col("_e.operations").alias("operations"),
    )


def _project(ops: Column, start: Column) -> Column:
    """Index of the list's last element in the candidate after applying the edit script."""
    return F.aggregate(
        ops,
        start,
        lambda p, o: F.when((o["op"] == "D") & (o["pos"] <= p), p - 1)
        .when((o["op"] == "I") & (o["pos"] <= p), p + 1)
        .otherwise(p),
    )


def fuzzy_matches(
    criteria: DataFrame, set_objects: DataFrame, freshness_ms: int, tolerance: float = 0.2,
    head_len: int | None = None, index: DataFrame | None = None,
) -> DataFrame:
    """Fuzzy candidates ranked by the edits inside the list's projected span: rank = 1 - edits / n."""
    kept = _near_pairs(_fuzzy_pairs(criteria, set_objects, tolerance, head_len, index))
    top = top_n_per_group(kept, ["criteria_id"], [F.col("rank").desc(), "cand_pos"], MAX_MATCHES, "_r")
    return top.select(*MATCH_COLUMNS[:-1], F.lit(freshness_ms).cast("bigint").alias("data_freshness_timestamp"))


def _near_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of ``_scripted_pairs`` with at most the allowed edits in the list's span, with rank, last time and full match."""
    ops = F.col("_e.operations")
    pairs = pairs.withColumn("_p", _project(ops, (F.col("n") - 1).cast("int")))
    pairs = pairs.withColumn("_hits", F.size(F.filter(ops, lambda o: o["pos"] <= F.col("_p"))))
    kept = pairs.where(F.col("_hits") <= F.col("m")).withColumn(
        "rank", F.lit(1.0) - F.col("_hits").cast("double") / F.col("n").cast("double")
    )
    inside = (F.col("_p") >= 0) & (F.col("_p") < F.col("set_length"))
    element = F.element_at(F.col("_h"), F.col("_p") + 1)
    last_ts = F.when(inside & (F.col("_p") < F.size("_h")), element["timestamp"]).otherwise(F.col("last_ts"))
    full = (F.col("set_length") == F.col("n")) & (F.col("_e.distance") == 0)
    return kept.withColumn("last_matching_element_timestamp", last_ts).withColumn("is_full_match", full)


def match_sets(criteria: DataFrame, set_objects: DataFrame, freshness_ms: int, tolerance: float = 0.2) -> DataFrame:
    """Head matches where a list has any; fuzzy matches for the other lists; tagged by strategy."""
    # Head results are at most five rows per list; keeping them avoids planning the head job twice.
    index = criteria_index(criteria, set_objects)
    head = checkpointed(head_matches(criteria, set_objects, freshness_ms, index).withColumn("strategy", F.lit("head")))
    # The lists left for fuzzy matching feed several branches; they are stored once (criteria rows only).
    rest = checkpointed(criteria.join(head.select("criteria_id").distinct(), "criteria_id", "left_anti"))
    head_len = fuzzy_head_length(criteria, tolerance)
    fuzzy = fuzzy_matches(rest, set_objects, freshness_ms, tolerance, head_len, index).withColumn(
        "strategy", F.lit("fuzzy")
    )
    cols = ["criteria_id", "strategy", *MATCH_COLUMNS[1:]]
    return head.select(*cols).unionByName(fuzzy.select(*cols))


def head_matches_of_all_sets(criteria: DataFrame, set_objects: DataFrame) -> DataFrame:
    """Every set that begins with a list's CIDs, ranked by how close its times are; neither search nor result is limited.

    Each set's first rows (one more than the longest list has) are gathered
    once, and its beginnings of every length that occurs among the lists are
    joined to the lists on the digest of their CIDs, so a common CID costs no
    more than any other. Only the times and the digest of a beginning are
    copied for that, which is all that a match needs. A match's position counts
    within its list.
    """
    lists = criteria.distinct().groupBy("criteria_id").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "pos", "object_cid"))).alias("items")
    )
    digest = lambda cids: F.unhex(F.sha2(F.to_json(cids), 256)).alias("head")
    lists = checkpointed(lists.select(
        "criteria_id", F.size("items").alias("n"), F.col("items.timestamp").alias("wanted"), digest(F.col("items.object_cid"))))
    sizes = [r["n"] for r in lists.select("n").distinct().collect()]
    if not sizes:
        sizes = [0]
    first = top_n_per_group(set_objects, ["user", "set_cid"], ["timestamp", "id"], max(sizes) + 1, "i")
    sets = first.groupBy("user", "set_cid").agg(
        F.array_sort(F.collect_list(F.struct("i", "object_cid", "timestamp"))).alias("rows")
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(sizes)]), lambda n: n <= F.size("rows"))
    heads = F.transform(lengths, lambda n: F.struct(
        n.alias("n"), digest(F.slice("rows.object_cid", 1, n)), F.slice("rows.timestamp", 1, n).alias("times"),
        (F.size("rows") == n).alias("is_full_match"),
    ))
    begun = sets.select("user", "set_cid", F.inline(heads))
    gaps = F.zip_with("times", "wanted", lambda r, c: F.abs(r - c))
    found = checkpointed(begun.join(lists, ["n", "head"]).select(
        "criteria_id", "user", "set_cid", F.aggregate(gaps, F.lit(0).cast("bigint"), lambda s, g: s + g).alias("d"),
        F.element_at("times", F.col("n")).alias("last_matching_element_timestamp"), "is_full_match",
    ))
    placed = position_in_group(
        found, ["criteria_id"], ["d", "user", "set_cid"], time_bucket(F.col("d")), "match_pos", {"farthest": F.col("d")})
    rank = F.when(F.col("farthest") == 0, F.lit(1.0)).otherwise(1 - F.col("d") / F.col("farthest"))
    return placed.select(
        "criteria_id", "user", "set_cid", F.col("match_pos").cast("bigint").alias("match_pos"), rank.alias("rank"),
        "last_matching_element_timestamp", "is_full_match",
    )


def _ordered_twos(sequences: DataFrame, *key: str) -> DataFrame:
    """Each two of a row's ``cids`` in their order, as segments of length 2 at no certain place (-1)."""
    twos = F.expr("""array_distinct(flatten(transform(cids, (a, i) -> transform(slice(cids, i + 2, size(cids)), b -> xxhash64(a, b)))))""")
    return sequences.select(*key, F.lit(2).alias("length"), F.lit(-1).alias("place"), F.explode(twos).alias("segment"))


def near_head_candidates(criteria: DataFrame, set_objects: DataFrame, tolerance: float, index: DataFrame) -> DataFrame:
    """Every set that may match a list within the tolerance: criteria_id, user, set_cid; none is missed.

    A match has at most m edits where the list meets the set. So if the first
    n - m - 1 CIDs of the list are cut into m + 1 segments, one of them stands
    unchanged in the set's head, shifted by m places at most. Lists and heads
    meet on such segments and their places, and each pair must also share the
    required number of rows. Where no edit is allowed, the set begins with the
    whole list. Where a segment would be a single CID, which very many sets may
    hold, lists and heads meet on two CIDs: at most m of those n - m - 1 are
    edited, so the first two others are among the first m + 2 of the list and
    stand in their order among the first 2m + 2 of the set.
    """
    if check_tolerance(tolerance) > 1 / 3:
        raise ValueError(f"a tolerance of at most 1/3 leaves segments to search by, got {tolerance}")
    c = clean_criteria(criteria)
    n = F.col("n")
    required, allowed = tolerance_terms(n, tolerance)
    lists = checkpointed(c.groupBy("criteria_id").agg(
        F.array_sort(F.collect_list(F.struct("i", "object_cid"))).alias("items"), F.count(F.lit(1)).alias("n")
    ).select("criteria_id", F.col("items.object_cid").alias("cids"), "n", required.alias("required"), allowed.cast("int").alias("m"))
        .withColumn("length", F.when(F.col("m") == 0, n).otherwise(F.greatest(F.lit(1), F.floor((n - F.col("m") - 1) / (F.col("m") + 1)))).cast("int"))
        .withColumn("by_two", (F.col("m") > 0) & (F.col("length") == 1) & (n - 2 * F.col("m") > 2)))
    by_two = lists.where("by_two")
    cuts = lists.where("not by_two").select("criteria_id", "cids", "m", "length", F.explode(F.expr("sequence(0, m)")).alias("k"))
    segments = cuts.select(
        "criteria_id", "length", F.expr("xxhash64(slice(cids, k * length + 1, length))").alias("segment"),
        F.explode(F.expr("sequence(greatest(0, k * length - m), k * length + m)")).alias("place"),
    )
    segments = segments.unionByName(_ordered_twos(by_two.withColumn("cids", F.expr("slice(cids, 1, m + 2)")), "criteria_id"))
    lengths = [r["length"] for r in lists.where("not by_two").select("length").distinct().collect()]
    reach = _max_int(lists, n + F.col("m"))
    heads, _ = set_heads(set_objects, index, reach)
    heads = heads.groupBy(*SET_KEY).agg(F.array_sort(F.collect_list(F.struct("i", "object_cid"))).alias("items"))
    length = F.explode(F.array(*[F.lit(x) for x in sorted(lengths)]).cast("array<int>")).alias("length")
    runs = heads.select(*SET_KEY, F.col("items.object_cid").alias("cids"), length).where("size(cids) >= length")
    runs = runs.select(*SET_KEY, "cids", "length", F.explode(F.expr("sequence(0, size(cids) - length)")).alias("place"))
    runs = runs.select(*SET_KEY, "length", "place", F.expr("xxhash64(slice(cids, place + 1, length))").alias("segment"))
    two_reach = _max_int(by_two, 2 * F.col("m") + 2)
    if two_reach:
        begun = heads.select(*SET_KEY, F.slice("items.object_cid", 1, two_reach).alias("cids"))
        runs = runs.unionByName(_ordered_twos(begun, *SET_KEY))
    pairs = segments.join(runs, ["length", "place", "segment"]).select("criteria_id", *SET_KEY).distinct()
    wanted = lists.select("criteria_id", "required", F.explode(F.array_distinct("cids")).alias("object_cid"))
    shared = pairs.join(wanted, "criteria_id").join(index, ["object_cid", *SET_KEY])
    counted = shared.groupBy("criteria_id", *SET_KEY, "required").agg(F.sum("_rows").alias("count"))
    return counted.where("count >= required").select("criteria_id", *SET_KEY)


def alike_lists(criteria: DataFrame) -> DataFrame:
    """Each list's criteria_id with ``first``, the smallest criteria_id of a list of the same CIDs in the same order."""
    cids = F.array_sort(F.collect_list(F.struct("i", "object_cid")))["object_cid"]
    lists = clean_criteria(criteria).groupBy("criteria_id").agg(F.unhex(F.sha2(F.to_json(cids), 256)).alias("cids"))
    lists = checkpointed(lists)
    return lists.join(lists.groupBy("cids").agg(F.min("criteria_id").alias("first")), "cids").select("criteria_id", "first")


def fuzzy_matches_of_all_sets(criteria: DataFrame, set_objects: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Every set whose beginning is a list but for a few edits, ranked by their number; neither search nor result is limited.

    A list's matches depend only on its CIDs in their order. So of the lists
    that are alike in them one is searched for, and all get its matches.
    """
    lists = alike_lists(criteria)
    criteria = checkpointed(criteria.join(lists.select(F.col("first").alias("criteria_id")).distinct(), "criteria_id", "left_semi"))
    index = criteria_index(criteria, set_objects)
    cands = checkpointed(near_head_candidates(criteria, set_objects, tolerance, index))
    found = checkpointed(_near_pairs(_scripted_pairs(criteria, set_objects, cands, tolerance)).select(
        "criteria_id", "user", "set_cid", "_hits", "rank", "last_matching_element_timestamp", "is_full_match"
    ))
    placed = position_in_group(found, ["criteria_id"], ["_hits", "user", "set_cid"], F.col("_hits"), "match_pos")
    placed = placed.withColumnRenamed("criteria_id", "first").join(lists, "first")
    return placed.select(
        "criteria_id", "user", "set_cid", F.col("match_pos").cast("bigint").alias("match_pos"), "rank",
        "last_matching_element_timestamp", "is_full_match",
    )


# Gets lists (criteria_id, pos, object_cid, timestamp) and set-object events; returns the columns of STRATEGY_COLUMNS.
Strategy = Callable[[DataFrame, DataFrame], DataFrame]
STRATEGY_COLUMNS = ["criteria_id", "user", "set_cid", "rank", "last_matching_element_timestamp", "is_full_match"]


def match_by_strategies(criteria: DataFrame, set_objects: DataFrame, strategies: Sequence[tuple[str, Strategy]]) -> DataFrame:
    """All matches of the first of the named strategies that finds any for a list: ``strategy`` and STRATEGY_COLUMNS.

    Each strategy gets only the lists that those before it left unmatched.
    """
    if not strategies:
        raise ValueError("give at least one strategy")
    rest, parts = criteria, []
    for place, (name, find) in enumerate(strategies, 1):
        found = find(rest, set_objects).select(*STRATEGY_COLUMNS)
        if place < len(strategies):
            # Read again to tell which lists are left.
            found = checkpointed(found)
            rest = checkpointed(rest.join(found.select("criteria_id").distinct(), "criteria_id", "left_anti"))
        parts.append(found.withColumn("strategy", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
