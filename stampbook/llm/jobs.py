"""The corpus operators applied to whole tables of a folder: each job is f(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm import bytepairs, exactdups, language, lexical, maintext, mixing, neardups, ngrams, quality, tokencounts, topk, toxicity
from stampbook.sources.tables import table_path
from stampbook.sources.workspace import ship_package


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(base, name))


def fold(parts: int) -> Column:
    """The part of a document: the CRC-32 of its id as text, modulo the number of parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents outside part 0 of 5."""
    docs = read(spark, base, "documents")
    labels = read(spark, base, "labels").where(fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted, *toxicity.PATTERNS)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts (A-Z in lower case) of every document, and whether it is the one that stays."""
    return exactdups.find_copies(read(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document, by runs of four words and a similarity of 0.8."""
    return neardups.near_duplicates(read(spark, base, "documents"), width=4, similarity=0.8)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned out, in shuffled order."""
    return mixing.mix_sources(read(spark, base, "documents"))


def byte_pair_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of the token ids, and of the bytes they decode to, of every document."""
    ranks = bytepairs.read_ranks(bytepairs.default_rank_file())
    return bytepairs.round_trip_digests(read(spark, base, "documents"), ranks)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside part 2 of 4."""
    docs = read(spark, base, "documents")
    found = language.identify_languages(docs, language.learn_field(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_words")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return maintext.extract_main_text(read(spark, base, "pages"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    return topk.top_k(read(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document, as the tokenizer counts them in the whole document."""
    ranks = bytepairs.read_ranks(bytepairs.default_rank_file())
    return tokencounts.count_line_tokens(read(spark, base, "documents"), ranks)


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a word model of the documents outside part 1 of 5."""
    docs = read(spark, base, "documents").select("doc_id", "text", (fold(5) != 1).alias("learn"))
    return ngrams.score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.search(read(spark, base, "documents"), read(spark, base, "benchmark"), k=10)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels of the documents outside part 1 of 3."""
    docs = read(spark, base, "documents")
    labels = read(spark, base, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.learn_voters(docs, labels))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
