"""What the corpus pipeline keeps of a small made-up corpus."""

import os
import random

import corpus_pipeline


def test_stages_keep_what_they_should(spark, scratch):
    # Made-up documents, labels and an insult.
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    text = lambda n=40: " ".join(rng.choices(words, k=n))
    clean = [text() for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(1000 + i, f"you blorp {text(10)}") for i in range(60)] + [(None, f"you blorp {text(10)}") for _ in range(3)]
    rows += [(5, f"you blorp {text(10)}")]  # shares its id with a clean document
    rows += [(2000, clean[0].upper()), (2001, clean[1]), (2002, clean[2] + " more"), (2003, None), (2004, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, Copy int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int(i >= 1000)) for i in (*range(200), *range(1000, 1050))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    kept = docs
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name.replace(" ", "-"))
        stage(spark, kept, scratch).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        ids[name] = sorted((r.doc_id for r in kept.collect()), key=str)
        assert {r.Copy for r in kept.collect()} == {7}
    everyone = {*range(300), *range(2000, 2005)}
    assert set(ids["toxicity"]) == everyone and len(ids["toxicity"]) == 305
    assert set(ids["exact dedup"]) == everyone - {0, 1, 2003}
    assert set(ids["near dedup"]) == everyone - {0, 1, 2003, 2002}
    assert set(ids["source mixing"]) <= set(ids["near dedup"])
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, scratch).collect()
    assert sorted((r.doc_id for r in tokens), key=str) == ids["source mixing"]
