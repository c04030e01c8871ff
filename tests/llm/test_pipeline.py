"""All corpus stages in a row; the documents are made up for the test."""

import numpy as np

import corpus_pipeline
from gaussfit.llm import pieces


def test_pipeline_keeps_one_clean_document_of_each_group(spark, scratch, monkeypatch):
    rng = np.random.default_rng(1)

    def prose(n=80):
        return " ".join(f"w{i}" for i in rng.integers(0, 3000, n))

    insults = ["grumbo", "zorkel", "idiot", "moron"]
    texts = {i: prose() for i in range(300)}
    toxic = {i for i in texts if i % 6 == 0}
    for i in toxic:
        texts[i] += " " + " ".join(insults)
    texts |= {1001: texts[1], 1002: texts[1].upper(), 1003: texts[7] + " ending", 1004: None, 1005: ""}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch).persist()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["toxicity"] == set(texts) - toxic
    assert kept["exact copies"] == kept["toxicity"] - {1, 1001, 1004}
    assert kept["near copies"] == kept["exact copies"] - {1003}
    letters = pieces.Pieces(["\u2581", "w", *"0123456789"], -np.ones(12), np.ones(12, bool))
    monkeypatch.setattr(pieces.Pieces, "load", lambda: letters)
    taken = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    # the first source weighs more than its size, so all of it is taken
    assert {i for i in kept["near copies"] if i % 2 == 0} <= taken <= kept["near copies"]
