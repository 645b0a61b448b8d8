"""Quality by nearest neighbours: the vote against a plain loop, held-out accuracy, and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from stampbook.llm import jobs, quality


def test_vote_equals_plain_loop():
    # Made-up texts and labels.
    texts = [f"{'word ' * (i % 7)}{'$$$ ' * (i % 3)}{i}" for i in range(60)]
    described, labels = quality.describe(texts), np.arange(60) % 3 == 0
    space = quality.find_space(described)
    vectors = space.place(described)
    got = quality.Voters(space, vectors[:40], labels[:40].astype(float)).vote(described)
    for i, vector in enumerate(vectors):
        alike = sorted(((float(vector @ v), bool(y)) for v, y in zip(vectors[:40], labels[:40])), reverse=True)[: quality.NEIGHBOURS]
        assert abs(got[i] - sum(s * y for s, y in alike if s > 0) / sum(s for s, _ in alike if s > 0)) < 0.1


def test_descriptions_count_words_and_shapes():
    one, both, empty = quality.describe(["Ab 12", "Ab 12", None])
    assert (one == both).all() and not empty.any()
    # Each character ends one run of every length.
    assert round(np.expm1(one[quality.WORD_BUCKETS :]).sum()) == 5 * quality.RUN
    assert round(np.expm1(one[: quality.WORD_BUCKETS]).sum()) == 2


def test_quality_held_out(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    out = jobs.document_quality(spark, base).where("held_out").join(jobs.read(spark, base, "labels"), "doc_id")
    right = out.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert len(right) == 2 and all(share > 0.93 for _, share in right)


def test_odd_texts_and_empty_tables(spark):
    rows = [(1, "good words"), (2, "BAD!! $$$"), (3, None), (4, ""), (4, ""), (None, "x"), (5, "y" * 3_000_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (9, 1), (None, 1), (4, None)], "doc_id long, label int")
    out = [(r.doc_id, r.score) for r in quality.score_quality(docs, quality.learn_voters(docs, labels)).collect()]
    assert len(out) == 7 and all(0 <= s <= 1 for _, s in out)
    score = dict(out)
    assert score[1] > 0.5 > score[2] and score[3] == score[4] == 0.5
    assert quality.learn_voters(docs, labels.limit(0)) is None and quality.learn_voters(docs.limit(0), labels) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
