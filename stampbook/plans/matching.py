"""Batched reverse lookup of committed sets for every criteria list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators import combine, matching
from stampbook.sources.outputs import saved
from stampbook.sources.tables import Ledger
from stampbook.sources.workspace import new_run_dir

# Fuzzy matching tolerance: share of a list's elements that may differ.
TOLERANCE = 0.2


def head_match_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Up to five sets per list holding every criteria CID."""
    led = Ledger(spark, base)
    return matching.head_candidates(led.match_criteria, led.event_add_set_object)


def fuzzy_match_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Up to five sets per list holding enough of its CIDs within the tolerance."""
    led = Ledger(spark, base)
    return matching.fuzzy_candidates(led.match_criteria, led.event_add_set_object, TOLERANCE)


def sequence_edit_script(spark: SparkSession, base: str) -> DataFrame:
    """Edit script from each list to each fuzzy candidate's truncated head."""
    led = Ledger(spark, base)
    return matching.edit_scripts(led.match_criteria, led.event_add_set_object, TOLERANCE)


def head_match_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets whose heads equal each list, ranked by timestamp closeness."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    return matching.head_matches(led.match_criteria, led.event_add_set_object, fresh)


def fuzzy_match_sets(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy candidates ranked by how few edits separate their head from each list."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    return matching.fuzzy_matches(led.match_criteria, led.event_add_set_object, fresh, TOLERANCE)


def match_sets(spark: SparkSession, base: str) -> DataFrame:
    """Best sets per list: head matches when any exist, else fuzzy matches; written as the match table."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    matches = matching.match_sets(led.match_criteria, led.event_add_set_object, fresh, TOLERANCE)
    return saved(spark, matches, os.path.join(new_run_dir(spark, "matches"), "matches"))


def head_match_all_sets(spark: SparkSession, base: str) -> DataFrame:
    """Every set that begins with a list's CIDs, ranked by timestamp closeness, without a limit on matches."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    found = matching.head_matches_of_all_sets(led.match_criteria, led.event_add_set_object)
    return found.withColumn("data_freshness_timestamp", F.lit(fresh).cast("bigint"))


def fuzzy_match_all_sets(spark: SparkSession, base: str) -> DataFrame:
    """Every set whose beginning is nearly a list, ranked by edits, without a limit on candidates or matches."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    found = matching.fuzzy_matches_of_all_sets(led.match_criteria, led.event_add_set_object, TOLERANCE)
    return found.withColumn("data_freshness_timestamp", F.lit(fresh).cast("bigint"))


def unordered_matches(criteria: DataFrame, set_objects: DataFrame) -> DataFrame:
    """A strategy: the sets that hold exactly a list's CIDs, each as often as the list does, in any order."""
    content = F.array_sort(F.collect_list("object_cid")).alias("content")
    lists = criteria.dropDuplicates(["criteria_id", "pos"]).groupBy("criteria_id").agg(content).withColumn("n", F.size("content"))
    # Only sets as long as some list are gathered.
    sizes = set_objects.groupBy("user", "set_cid").agg(F.count("*").cast("int").alias("n"), F.max("timestamp").alias("last"))
    sizes = sizes.join(lists.select("n").distinct(), "n", "left_semi")
    sets = set_objects.join(sizes, ["user", "set_cid"]).groupBy("user", "set_cid", "n", "last").agg(content)
    return lists.join(sets, ["n", "content"]).select(
        "criteria_id", "user", "set_cid", F.lit(1.0).alias("rank"), F.col("last").alias("last_matching_element_timestamp"),
        F.lit(True).alias("is_full_match"),
    )


STRATEGIES = (
    ("head", matching.head_matches_of_all_sets), ("unordered", unordered_matches), ("fuzzy", matching.fuzzy_matches_of_all_sets),
)


def match_sets_own_strategies(spark: SparkSession, base: str, strategies=STRATEGIES) -> DataFrame:
    """Sets for every list by an ordered chain of (name, strategy), to which users add functions of their own."""
    led = Ledger(spark, base)
    fresh = combine.data_freshness_timestamp(led.last_batch_processing_time)
    found = matching.match_by_strategies(led.match_criteria, led.event_add_set_object, strategies)
    columns = ["criteria_id", "strategy", *matching.STRATEGY_COLUMNS[1:]]
    return found.select(*columns, F.lit(fresh).cast("bigint").alias("data_freshness_timestamp"))
