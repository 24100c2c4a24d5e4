"""Credentials in texts: fixed rules, and a character-level convolutional network for what they miss.

Three rules find assignments to telling names, access keys and long hexadecimal strings. Every
other run of key-like characters is a candidate, which the network judges by its characters and
those around it. The network is small enough to run in numpy inside the scan. It is trained on
labelled findings; part of them is kept back to calibrate its scores as probabilities and to set
the threshold as high as the demanded recall allows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.tasks import about, add_columns, saved, sent_to_tasks, small_or_shuffled

#: The rules in the order in which equal starts are listed. Lengths are checked on the whole match.
RULES = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_VALUE = 6
#: Other runs of key characters with a digit and a letter are for the network to judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEARNED = "key"

#: The network sees so many characters before a candidate, and so many from its start.
BEFORE, WITHIN = 24, 56
#: If that doesn't show a candidate's end and AFTER more characters, it also looks at VIEW characters every STEP,
#: without those around them: plain words beside a key would hide it.
AFTER, VIEW, STEP = 8, 24, 12
#: Documents that findings are taken from, about; if there are more, a pseudo-random choice by document id.
TRAINING_DOCUMENTS = 20_000
#: Words that no rule matches, taken from each of these documents as counter-examples, at most; a pseudo-random
#: choice by position, so that all parts of long texts are represented.
COUNTER_EXAMPLES = 8
#: About so many secrets, and as many counter-examples, are collected for training at most; a pseudo-random choice
#: by document and position, as single documents can hold any number of them.
TRAINING_FINDINGS = 200_000
LEAST_RECALL = 0.98


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and rule of each match, leftmost and not overlapping within a rule."""
    found = []
    for order, (kind, pattern) in enumerate(RULES.items()):
        for match in pattern.finditer(text):
            if kind != "assign" or match.end(1) - match.start(1) >= LEAST_VALUE:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Runs of key characters that touch none of the given spans."""
    runs = [m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    reach = np.maximum.accumulate([0, *(end for _, end, _ in spans)])  # how far the spans up to each one go
    before = np.searchsorted([start for start, _, _ in spans], [b for _, b in runs], "left")
    return [(a, b) for (a, b), i in zip(runs, before, strict=True) if reach[i] <= a]


def windows(texts: list[tuple[str, int]]) -> np.ndarray:
    """Character codes around each (text, start); 0 outside the text, 127 for everything above ASCII."""
    codes = np.zeros((len(texts), BEFORE + WITHIN), np.uint8)
    for row, (text, start) in zip(codes, texts, strict=True):
        piece = text[max(0, start - BEFORE) : start + WITHIN]
        at = max(0, BEFORE - start)
        row[at : at + len(piece)] = np.minimum(np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32), 127)
    return codes


def looks(start: int, end: int) -> range:
    """Where the network looks at a candidate: at its start, and at further places if it is long."""
    return range(start, start + 1 if end + AFTER <= start + WITHIN else end + AFTER - VIEW + STEP, STEP)


@dataclass
class CharNetwork:
    """Character embedding, one convolution, maximum over positions, and a logistic output."""

    width: int = 5
    threshold: float = 1.0
    scale: tuple[float, float] = (1.0, 0.0)
    layers: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        random = np.random.default_rng(11)
        shapes = ((128, 8), (self.width * 8, 24), (24,), (24,), (1,))
        self.layers = [random.normal(0, 0.3 if len(s) > 1 or s == (24,) else 0.1, s) for s in shapes]

    def _forward(self, codes: np.ndarray):
        embedding, filters, offset, output, bias = self.layers
        seen = sliding_window_view(embedding[codes], self.width, axis=1).transpose(0, 1, 3, 2)
        seen = seen.reshape(*seen.shape[:2], -1)
        response = seen @ filters + offset
        best = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return seen, best, pooled, pooled @ output + bias

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self._forward(codes[i : i + 512])[3] for i in range(0, len(codes), 512))])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self._scores(codes) + shift, -50, 50)))

    def fit(self, codes: np.ndarray, secret: np.ndarray, steps: int = 400, batch: int = 128) -> None:
        """Train on three quarters of the findings, calibrate and set the threshold on the rest."""
        random = np.random.default_rng(12)
        order = random.permutation(len(codes))
        kept, used = order[: len(order) // 4], order[len(order) // 4 :]
        groups = [used[secret[used] == y] for y in (0, 1)]
        if not all(map(len, groups)) or not secret[kept].any():
            return
        mean, square = ([np.zeros_like(x) for x in self.layers] for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([random.choice(g, batch // 2) for g in groups])
            shown = codes[rows].copy()
            shown[random.random(len(rows)) < 0.5, :BEFORE] = 0  # the candidate itself must suffice, too
            seen, best, pooled, score = self._forward(shown)
            error = (1 / (1 + np.exp(-score)) - secret[rows]) / len(rows)
            back = error[:, None] * self.layers[3] * (pooled > 0)
            at = np.take_along_axis(seen, best[:, :, None], 1)  # row, filter, input
            inputs = np.einsum("nf,df->nfd", back, self.layers[1]).reshape(len(rows), -1, self.width, 8)
            embedding = np.zeros_like(self.layers[0])
            chars = shown[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(self.width)]
            np.add.at(embedding, chars, inputs)
            gradients = [embedding, np.einsum("nf,nfd->df", back, at), back.sum(0), error @ pooled, error.sum(keepdims=True)]
            for x, g, m, s in zip(self.layers, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                x -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        score, truth = self._scores(codes[kept]), secret[kept]
        slope, shift = 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(slope * score + shift, -50, 50))) - truth
            slope, shift = slope - 0.05 * (error * score).mean(), shift - 0.05 * error.mean()
        self.scale = (float(slope), float(shift))
        self.threshold = float(np.quantile(self.probability(codes[kept][truth == 1]), 1 - LEAST_RECALL, method="lower"))


def train(findings: DataFrame) -> CharNetwork:
    """Fit a network to findings (`text`, `start` in characters, `secret` 0 or 1), which must be a bounded number.

    Without findings of both kinds the network reports nothing.
    """
    rows = findings.collect()
    network = CharNetwork()
    network.fit(windows([(r.text, r.start) for r in rows]), np.array([r.secret for r in rows], np.float64))
    return network


def _counter_examples(text: str, spans: list[tuple[int, int, str]]) -> list[int]:
    """Starts of up to COUNTER_EXAMPLES long words or numbers outside the given spans, from anywhere in the text."""
    words = np.array([m.start() for m in re.finditer(r"[\w+/=-]{9,}", text)], np.int64)
    ends = np.maximum.accumulate([0, *(end for _, end, _ in spans)])
    words = words[ends[np.searchsorted([start for start, _, _ in spans], words, "right")] <= words]
    mixed = (words + len(text)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return words[np.argsort(mixed ^ mixed >> np.uint64(32))[:COUNTER_EXAMPLES]].tolist()


def rule_findings(docs: DataFrame) -> DataFrame:
    """Findings labelled by the rules: the values they match are secrets, other long words and numbers aren't.

    Taken from about TRAINING_DOCUMENTS documents, with up to COUNTER_EXAMPLES others from each, and bounded by
    TRAINING_FINDINGS; `text` is cut to what the network sees.
    """

    def start():
        def find(texts: pa.Array) -> list[pa.Array]:
            found = []
            for text in texts.to_pylist():
                spans = rule_spans(text or "")
                values = [RULES["assign"].match(text, a).start(1) if kind == "assign" else a for a, _, kind in spans]
                starts = [(a, 1) for a in values] + [(a, 0) for a in _counter_examples(text or "", spans)]
                found.append([{"text": text[max(0, a - BEFORE) : a + WITHIN], "start": min(a, BEFORE), "secret": y, "at": a} for a, y in starts])
            return [pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("start", pa.int32()), ("secret", pa.int32()), ("at", pa.int32())])))]

        return find

    ids = about(docs.where("doc_id is not null").select("doc_id"), TRAINING_DOCUMENTS, "doc_id")
    chosen = docs.select("doc_id", "text").join(small_or_shuffled(ids), "doc_id")
    found = add_columns(chosen, "text", "found array<struct<text string, start int, secret int, at int>>", start, drop=("text",))
    found = saved(found.selectExpr("doc_id", "inline(found)"), "findings")
    for secret, count in found.groupBy("secret").count().collect():
        if count > TRAINING_FINDINGS:
            found = found.where(f"secret <> {secret} or pmod(xxhash64(doc_id, at), {count}) < {TRAINING_FINDINGS}")
    return found.select("text", "start", "secret")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span, given by start, replaced by [SECRET]; overlapping spans become one."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += text[done:start], "[SECRET]"
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, network: CharNetwork, text: str = "text", drop: tuple[str, ...] = (), redacted: bool = False) -> DataFrame:
    """Append `secrets`: kind, start and end (in characters, end exclusive) of each span, by start.

    Kinds are those of RULES, and LEARNED for spans that only the network found. Null and empty texts
    have none. If asked for, `redacted` holds the text without its secrets, null for a null text.
    Columns named like the new ones are replaced, other columns are kept, except those in `drop`.
    """
    read = sent_to_tasks(docs.sparkSession, network)
    kinds = [*RULES, LEARNED]

    def start():
        network = read()

        def find(texts: pa.Array) -> list[pa.Array]:
            rows = texts.to_pylist()
            spans = [rule_spans(t) if t else [] for t in rows]
            open_runs = [(i, a, b) for i, t in enumerate(rows) if t for a, b in candidates(t, spans[i])]
            places = [(i, a, at) for i, a, b in open_runs for at in looks(a, b)]
            codes = windows([(rows[i], at) for i, _, at in places])
            first = np.array([a == at for _, a, at in places], bool)
            codes[~first, :BEFORE] = codes[~first, BEFORE + VIEW :] = 0
            highest = np.maximum.reduceat(network.probability(codes), np.flatnonzero(first)) if places else []
            for (i, a, b), score in zip(open_runs, highest, strict=True):
                if score >= network.threshold:
                    spans[i].append((a, b, LEARNED))
            spans = [sorted(s, key=lambda x: (x[0], kinds.index(x[2]))) for s in spans]
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans]
            new = [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]
            if redacted:
                new.append(pa.array([t and redact(t, s) for t, s in zip(rows, spans, strict=True)], pa.string()))
            return new

        return find

    columns = "secrets array<struct<kind string, start int, end int>>" + ", redacted string" * redacted
    return add_columns(docs, text, columns, start, drop)


def _joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return find_secrets(docs, train(rule_findings(docs)), drop=("text",)).select(
        "doc_id",
        *(count(kind) for kind in RULES),
        F.sha2(_joined(f"filter(secrets, s -> s.kind <> '{LEARNED}')"), 256).alias("base_sha256"),
        _joined("secrets").alias("spans"),
    )
