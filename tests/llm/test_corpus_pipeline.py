"""Each pipeline stage takes effect, and clean documents pass through all of them."""

from __future__ import annotations

import corpus_pipeline
from tickwarden.llm.near_duplicates import near_duplicate_groups


def test_stages(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts, results = docs.columns, [docs.count()], []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).persist()
        results.append(docs)
        counts.append(docs.count())
    assert all(r.columns == columns for r in results[:-1])
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0.7 * counts[0]
    assert near_duplicate_groups(results[1]).where("not kept").isEmpty()
    clean, redacted = results[2], results[3]
    changed = clean.join(redacted.select("doc_id", "text", "n_chars").toDF("doc_id", "new", "n"), "doc_id").where("text <> new")
    assert changed.count() > 0 and changed.where("not contains(new, '[SECRET]') or n <> length(new)").isEmpty()
    assert redacted.where("text rlike 'token = \"[0-9a-f]'").isEmpty()


def test_own_columns_stay(spark, data_dir):
    """Columns named like what the operators compute keep their values; made-up texts, one with a made-up secret."""
    words = " ".join(f"plain{i}" for i in range(30))
    rows = [(1, words, "en", "web", 7, "a", "b", 1.5), (2, f"{words.replace('plain', 'other')} token = 0123456789abcdef0123456789", "en", "web", 9, "c", "d", 2.5), (3, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, items string, `secrets.x` string, score double")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "items", "secrets.x", "score"], name
    kept = {r.doc_id: tuple(r)[4:] for r in docs.collect()}
    assert kept[3] == (None,) * 4 and {i: r[1:] for i, r in kept.items() if i < 3} == {1: ("a", "b", 1.5), 2: ("c", "d", 2.5)}
