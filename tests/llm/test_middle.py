"""Fill-in-the-middle texts against plain slicing, and the way back; all texts are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tickwarden.llm.middle import RUN, fill_in_middle, restored

TEXTS = [None, "", "a", "ab", "two\r\nlines\n", "\n", "𝒳é漢🙂" * 5, "$1 \\ {2}+ $3", "<P", "<S<S", "holds <M> itself", "<P>", "> < P <", "x" * RUN, "é\n" * RUN, "🙂" * (3 * RUN + 7)]


def _plain(id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{id}".encode()).hexdigest()
    draw = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(text) + 1) for d in draw[:2])
    if not text or id is None or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if draw[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_restores(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)] + [(None, "without an id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, `row.x` string, N int")
    found = fill_in_middle(docs).withColumn("restored", restored()).collect()
    got = [(r.doc_id, r.text, r["row.x"], r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found]
    assert sorted(got, key=str) == sorted(((i, t, "kept", *_plain(i, t), t or "") for i, t in rows), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents_and_a_very_long_one(spark):
    docs = spark.range(1).select(F.lit(8).alias("doc_id"), F.repeat(F.lit("long é "), 500_000).alias("text"))
    assert fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle(docs).select(restored() == F.col("text"), F.col("n") == 3_500_000).first() == (True, True)
