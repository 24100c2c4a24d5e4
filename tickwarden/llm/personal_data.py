"""Personal data in texts by weak supervision, with DataFrame and SQL functions alone.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Looser shapes (numbers in
groups, spelled-out addresses, account numbers) give candidates for further spans. Nobody has labelled
those, so labellers of three sorts vote on every span: patterns, a gazetteer of known prefixes and
suffixes, and the words before it. Expectation-maximisation estimates from their agreement alone how
reliable each labeller is and how likely each combination of votes means personal data. These
probabilities train a logistic classifier that also sees the shape of a span and has the last word
on candidates; spans of the fixed patterns always stay.

Everything that is counted over the corpus is a table of vote and shape combinations, which has at
most 3**5 * 2**4 rows, so both models are fitted on the driver in moments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.tasks import saved

#: Kind, pattern, and what a match `m` must fulfil. The patterns never try a start inside a run of characters
#: that failed as a whole (unless a match ended there), and never give back what they took; both keep long
#: texts fast and change no match.
BASE = (
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++", "true"),
    ("ip", r"(?:(?<![0-9])|\\G)[0-9]++(?:\\.[0-9]++){3}", r"m rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'"),
    ("card", r"[0-9](?:[\\x20-]?[0-9]){15,}+", "luhn"),
    ("phone", r"\\+[0-9][\\x20().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15"),
)
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = f"""length({_DIGITS}) between 16 and 19 and aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + element_at(
    if(i % 2 = 1, array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)), int(substring({_DIGITS}, -i, 1)) + 1)) % 10 = 0"""

#: Shapes that may be personal data: grouped digits, an address with its signs spelled out, an account number.
CANDIDATE = (
    r"(?<![\\w+.-])(?:\\(?[0-9]{2,4}\\)?[\\x20.-][0-9]{2,4}[\\x20.-][0-9]{3,4}"
    r"|[A-Za-z0-9._-]{1,64}\\x20?[\\[(]at[\\])]\\x20?[A-Za-z0-9-]{1,64}\\x20?[\\[(]dot[\\])]\\x20?[A-Za-z]{2,10}"
    r"|[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){3,7})(?![\\w-])"
)
LEARNED = "contact"

#: Each labeller votes for (1) or against (-1) a span `s` with text `s.m` and preceding text `s.before`, or not (0).
LABELLERS = {
    "strict": r"if(s.m rlike '@|^\\+[0-9]|^[A-Z]{2}[0-9]{2}|[\\[(]at[\\])]', 1, if(s.m rlike '^[0-9]{4}[ .-]', -1, 0))",
    "grouped": r"if(s.m rlike '^\\(?[0-9]{3}\\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$', 1, if(s.m rlike '^(19|20)[0-9]{2}[ .-][01]?[0-9]', -1, 0))",
    "gazetteer": r"if(s.m rlike '(?i)[.)\\]] ?(com|org|net|edu|gov|de|fr|es|uk)$|^\\+(1|33|34|44|49)[^0-9]|^(DE|FR|ES|GB|IT|NL)[0-9]{2}', 1, 0)",
    "context": r"if(s.before rlike '(?i)(mail|phone|tel|call|mobile|fax|contact|card|iban|account|ssn|reach me)[^\\n]{0,20}$', 1, 0)",
    "other_context": r"if(s.before rlike '(?i)(version|isbn|order|page|chapter|section|total|figure|table|no\\.)[^\\n]{0,12}$', -1, 0)",
}
#: What the classifier sees of a span besides the votes.
SHAPES = {
    "long": "length(s.m) >= 14",
    "digits": "s.m rlike '^[^A-Za-z]*$'",
    "spaced": "s.m rlike ' '",
    "introduced": "s.before rlike '[:=(<] ?$'",
}
CONTEXT_CHARS = 40

_NONE = "cast(array() AS array<struct<kind: string, start: int, end: int, m: string, before: string>>)"


def _let(name: str, value: str, then: str) -> str:
    """SQL that computes a value once and uses it by name."""
    return f"transform(array({value}), {name} -> {then})[0]"


def _starts(found: str, gaps: str) -> str:
    """SQL for the position of each match, given the matches and the texts before them.

    An aggregation copies its lists at every step. So they hold numbers only, and the matches are taken in blocks,
    as many as there are matches in one, with a list for each: many matches in one text then cost little more than few.
    """
    lengths = f"zip_with({found}, {gaps}, (m, gap) -> struct(length(gap) AS gap, length(m) AS m))"
    per_block = f"greatest(int(sqrt(size({found}))), 1)"
    blocks = f"transform(sequence(1, size({found}), {per_block}), i -> slice(lengths, i, {per_block}))"
    added = """aggregate(block, struct(blocks.at AS at, cast(array() AS array<int>) AS done),
        (sum, x) -> struct(sum.at + x.gap + x.m AS at, concat(sum.done, array(sum.at + x.gap)) AS done),
        sum -> struct(sum.at AS at, concat(blocks.done, array(sum.done)) AS done))"""
    none = "struct(0 AS at, cast(array() AS array<array<int>>) AS done)"
    return _let("lengths", lengths, f"aggregate({blocks}, {none}, (blocks, block) -> {added}, blocks -> flatten(blocks.done))")


def _spans(text: str, kind: str, pattern: str, holds: str) -> str:
    """SQL for the matches of a pattern as kind, start, end (in characters), match and preceding text.

    The text between matches comes from splitting at the same pattern, and lengths add up to positions. The
    preceding text reaches back to the start of the match before at most.
    """
    before = f"substring(concat(coalesce(get(found, i - 1), ''), gaps[i]), -{CONTEXT_CHARS})"
    placed = f"transform(found, (m, i) -> struct('{kind}' AS kind, starts[i] AS start, starts[i] + length(m) AS end, m AS m, {before} AS before))"
    spans = f"filter({placed}, x -> {_let('m', 'x.m', holds)})"
    gaps = f"slice(split({text}, '{pattern}', -1), 1, size(found))"
    some = _let("gaps", gaps, _let("starts", _starts("found", "gaps"), spans))
    return _let("found", f"regexp_extract_all({text}, '{pattern}', 0)", f"if(size(found) = 0, {_NONE}, {some})")


def _apart(more: str, base: str) -> str:
    """SQL for the candidates of `more` that touch no span of `base`.

    Those are the ones before whose end as many base spans start as end before their start. A candidate's place
    among the sorted base positions, less the candidates before it, gives each number.
    """

    def base_before(position: str, base_position: str, base_first: bool) -> str:
        points = f"transform({base}, b -> struct(b.{base_position} AS at, {int(not base_first)} AS turn, -1 AS n))"
        asked = f"transform({more}, (c, n) -> struct(c.{position} AS at, {int(base_first)} AS turn, n AS n))"
        return f"filter(transform(array_sort(concat({points}, {asked})), (x, i) -> if(x.n < 0, -1, i - x.n)), n -> n >= 0)"

    kept = _let("started", base_before("end", "start", False), _let("ended", base_before("start", "end", True), f"filter({more}, (c, n) -> started[n] = ended[n])"))
    return f"if(size({base}) = 0 or size({more}) = 0, {more}, {kept})"


def _candidate_spans(docs: DataFrame, text: str) -> DataFrame:
    """Append `spans`: base spans by kind and start, then candidates that touch none of them, with votes and shapes."""
    signs = {"email": f"contains({text}, '@')", "phone": f"contains({text}, '+')"}
    each = [
        f"if({signs.get(kind, 'true')}, {_spans(text, kind, pattern, _LUHN if holds == 'luhn' else holds)}, {_NONE})"
        for kind, pattern, holds in (*BASE, (LEARNED, CANDIDATE, "true"))
    ]
    marks = ", ".join([*(f"{sql} AS {name}" for name, sql in LABELLERS.items()), *(f"int({sql}) AS {name}" for name, sql in SHAPES.items())])
    spans = f"transform(concat(base, {_let('more', each[-1], _apart('more', 'base'))}), s -> struct(s.kind, s.start, s.end, {marks}))"
    return docs.withColumn("spans", F.expr(_let("base", f"concat({', '.join(each[:-1])})", spans)))


def reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Expectation-maximisation over vote combinations and their counts: each one's probability of being personal data.

    Labellers vote independently given the truth; each has its own rates of voting for, against and not
    at all, for either truth. The start is a weighted majority, and every rate keeps a small prior.
    """
    truth = [1 / (1 + math.exp(-1.5 * sum(v))) for v, _ in votes]
    for _ in range(rounds):
        total = sum(n for _, n in votes) + 2
        share = (sum(p * n for p, (_, n) in zip(truth, votes, strict=True)) + 1) / total
        logs = [math.log(share / (1 - share))] * len(votes)
        for k in range(len(LABELLERS)):
            for value in (-1, 0, 1):
                yes = sum(p * n for p, (v, n) in zip(truth, votes, strict=True) if v[k] == value) + (2 if value == 1 else 1)
                no = sum((1 - p) * n for p, (v, n) in zip(truth, votes, strict=True) if v[k] == value) + (2 if value == -1 else 1)
                odds = math.log(yes / (share * total + 2)) - math.log(no / ((1 - share) * total + 2))
                logs = [x + odds * (v[k] == value) for x, (v, _) in zip(logs, votes, strict=True)]
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in logs]
    return truth


def span_classifier(spans: DataFrame) -> list[float]:
    """Weights of votes and shapes and a constant, fitted to the probabilities that the votes imply."""
    names = [*LABELLERS, *SHAPES]
    counts = [(tuple(r[:-1]), r[-1]) for r in spans.select(F.explode("spans").alias("s")).groupBy(*(F.col(f"s.{n}").alias(n) for n in names)).count().collect()]
    votes: dict[tuple[int, ...], int] = {}
    for row, n in counts:
        votes[row[: len(LABELLERS)]] = votes.get(row[: len(LABELLERS)], 0) + n
    truth = dict(zip(votes, reliabilities(list(votes.items())), strict=True)) if votes else {}
    weights = [0.0] * (len(names) + 1)
    total = sum(n for _, n in counts)
    for _ in range(400 if total else 0):
        slopes = [0.02 * w for w in weights]
        for row, n in counts:
            row1 = (*row, 1)
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row1, strict=True)))) - truth[row[: len(LABELLERS)]]
            slopes = [s + error * n / total * x for s, x in zip(slopes, row1, strict=True)]
        weights = [w - 0.5 * s for w, s in zip(weights, slopes, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in each text: the id column, and `spans` (array of kind, start, end).

    Positions count characters, ends are exclusive. Base kinds come in the order of BASE, then LEARNED;
    within a kind spans are sorted by start. Null and empty texts have none. Other columns are ignored.
    """
    texts = docs.select(F.col(id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = saved(_candidate_spans(texts, "text").drop("text"), "personal-data")
    *weights, constant = span_classifier(found)
    score = " + ".join([f"double({constant!r})", *(f"s.{n} * double({w!r})" for n, w in zip([*LABELLERS, *SHAPES], weights, strict=True))])
    kept = f"filter(spans, s -> s.kind <> '{LEARNED}' or {score} > 0)"
    return found.select(id, F.expr(f"transform({kept}, s -> struct(s.kind, s.start, s.end))").alias("spans"))


def _joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the base spans, and all spans."""
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id",
        *(count(kind) for kind, _, _ in BASE),
        F.sha2(_joined(f"filter(spans, s -> s.kind <> '{LEARNED}')"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )
