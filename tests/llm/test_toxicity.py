"""The toxicity model finds held-out toxic documents and the sentences that make them so."""

from __future__ import annotations

import random
import zlib

from tickwarden.llm import toxicity


def _documents(n, seed):
    """Made-up documents; those with one of three invented insults in one sentence are toxic."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(f"word{rnd.randrange(60)}" for _ in range(6)) for _ in range(rnd.randrange(1, 9))]
        toxic = i % 4 == 0
        if toxic:
            sentences[rnd.randrange(len(sentences))] += f" {rnd.choice(['Blorg', 'ZNÉRF', 'grumpf'])} word1"
        rows.append((i, ". ".join(sentences) + "!", int(toxic)))
    return rows


def test_learns_and_locates(spark):
    model = toxicity.train(spark.createDataFrame(_documents(400, 1), "doc_id long, text string, toxic int"))
    odd = [(900, None, 0), (901, "", 0), (902, ".!? \n", 0), (903, "word1 " * 100_000 + ". you blorg!", 1)]
    rows = spark.createDataFrame(_documents(200, 2) + odd, "doc_id long, body string, toxic int").selectExpr("*", "'old' AS Score")
    got = toxicity.score_documents(rows, model, "body").collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.toxic) for r in got) and all(0 <= r.score <= 1 for r in got)
    for r in got:
        assert len(r.offending) == r.toxic
        assert all(any(word in s.lower() for word in ("blorg", "znérf", "grumpf")) for s in r.offending)


def test_without_toxic_documents(spark):
    for rows in ([], [("a b", 0)]):
        model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
        assert toxicity.score_documents(spark.createDataFrame([("a b",)], "text string"), model).first().score < 0.1


def test_held_out_labels_are_never_read(spark):
    rows = _documents(80, 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "text")
    held = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    labels = lambda other: spark.createDataFrame([(i, other if i in held else y) for i, _, y in rows] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    a, b = (toxicity.train_on_labels(docs, labels(other)) for other in (0, 1))
    assert held == {r.doc_id for r in docs.where(toxicity.held_out()).collect()}
    assert a.words.tolist() == b.words.tolist() and a.bias == b.bias


def test_accuracy_on_held_out_documents(spark, data_dir):
    scored = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.75 * (counts[1, 1] + counts[1, 0]) and counts[0, 1] < 0.02 * counts[0, 0]
