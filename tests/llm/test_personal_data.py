"""Personal data against the plain patterns in Python, and votes of labellers. All data here is made up."""

from __future__ import annotations

import re

from tickwarden.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    None, "", "a@b.c_x@y.z a@b@c.d.e. é@x.org ü.a+b@x-.y-", "1.2.3.4.5.6.7.8 256.1.1.1 001.0255.3.4 1.2.3 9.9.9.99999999999999999999",
    "10.0.0.1 0.0.0.0 1.2.3.00 127.0.0.1, 000.00.0.0256",
    "4111 1111-1111 1111, 4111111111111112 4111  111111111111 79927398713 4111111111111111000 " + "4" * 30,
    "🙂 +1 (017) 555-7713) +49.30.12 +1+2345678901 +1 ... 2 +12345678901234567", "x" * 100_000, "1" * 100_000, "1 " * 50_000, "+1" + "." * 100_000, "a.b" * 30_000 + "@",
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_base_spans(spark, data_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, body string, spans string")
    got = {r.id: [tuple(s) for s in r.spans if s.kind != pd.LEARNED] for r in pd.find_personal_data(rows, "id", "body").collect()}
    for i, text in enumerate(texts):
        assert got[i] == _expected(text or ""), text and text[:200]


def test_learned_spans(spark):
    texts = ["call me: 555-123-4567 today", "phone (030) 555-1234", "mail jo [at] example [dot] org", "see section 2020-11-1234", "order 1234 5678 9012"] * 20
    texts += ["write to a@example.com", "phone +1 (555) 123-4567"] * 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in pd.find_personal_data(rows).collect()}
    assert [got[i] for i in range(5)] == [[pd.LEARNED]] * 3 + [[]] * 2


def test_no_documents(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_candidates_apart_from_base_spans(spark):
    texts = ["555-123-4567 1.2.3.4 020 555 1234+49 20 555 1234", "12.34.567 1.22.33.444 call 555-123-4567", "+1 555-123-4567 555-123-4567", "555-123-4567"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pd._candidate_spans(rows, "text").collect():
        base = [(s, e) for _, s, e in _expected(r.text)]
        found = [m.span() for m in re.finditer(pd.CANDIDATE.replace("\\\\", "\\"), r.text)]
        apart = [(s, e) for s, e in found if not any(s < b and a < e for a, b in base)]
        assert [(s.start, s.end) for s in r.spans if s.kind == pd.LEARNED] == apart


def test_very_many_matches(spark):
    text = "1.2.3.4, 555-123-4567 " * 30_000
    spans = pd._candidate_spans(spark.createDataFrame([(1, text)], "doc_id int, text string"), "text").first().spans
    assert [s.start for s in spans] == [*range(0, len(text), 22), *range(9, len(text), 22)]
