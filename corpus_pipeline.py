"""A training corpus from raw documents: filter, de-duplicate, mix and encode.

``STAGES`` are applied in order by ``run``. Each takes (spark, docs, sf_dir),
where docs is what the stage before it kept, and returns a DataFrame that is
written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampbook.llm import bytepairs, exactdups, jobs, mixing, neardups, toxicity
from stampbook.sources.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, learned from the labelled ones, doesn't find toxic."""
    grammar = toxicity.learn_grammar(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, grammar)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exactdups.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return neardups.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights, in shuffled order."""
    return mixing.mix_sources(docs, number=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, in the order of the mix: doc_id, n_tokens, token_ids."""
    return bytepairs.encode_texts(docs, bytepairs.read_ranks(bytepairs.default_rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the documents of a folder; each stage's output stays in the shared folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
