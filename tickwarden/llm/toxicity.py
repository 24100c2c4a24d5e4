"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

Only documents carry labels, but a document is toxic as soon as one sentence is. Each sentence
gets a probability from its words (a logistic score), and a document's probability is the noisy-or
of its sentences: 1 minus the product of their complements. Training fits the word weights to the
document labels through the noisy-or, so the blame moves to the sentences that explain the labels;
afterwards the sentences with a high probability of their own are reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bytetext import ALPHANUMERIC, blocks, byte_class, prefix_hashes, span_hashes, utf8, words
from tickwarden.llm.tasks import about, add_columns, saved, sent_to_tasks, small_or_shuffled

#: Labelled documents that the model is fitted on, about; if there are more, a pseudo-random choice by document id.
TRAINING_DOCUMENTS = 20_000
#: A document with at least this probability counts as toxic.
TOXIC = 0.3
#: A word needs so many toxic documents, and so many times the usual share of them, to be a feature.
LEAST_DOCUMENTS, LEAST_LIFT = 3, 2.0

STEPS, RATE, PENALTY = 200, 0.3, 1e-4
_SENTENCE_END = byte_class((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))


@dataclass
class ToxicityModel:
    """Sorted hashes of the words that carry a weight, their weights, and the score of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Words of some texts and the sentences they form; sentences without words don't count."""

    hashes: np.ndarray
    sentence: np.ndarray  # of each word
    text: np.ndarray  # of each sentence
    start: np.ndarray  # first byte of each sentence
    end: np.ndarray


def split(texts: pa.Array) -> tuple[np.ndarray, Sentences]:
    """The texts' bytes, and their words and sentences (up to a line end, full stop, question or exclamation mark)."""
    data, starts = utf8(texts)
    first, end, of = words(data, starts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(of))
    part = np.cumsum(_SENTENCE_END[data])[first] if len(first) else first
    new = np.ones(len(first), bool)
    new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(first))[: len(at)] - 1
    return data, Sentences(
        span_hashes(prefix_hashes(data), first, end).view(np.int64), np.cumsum(new) - 1, text[at], first[at], end[last]
    )


def _known_words(known: np.ndarray, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """Sentence and place among the known words of each word that is one, once per sentence however often it stands there."""
    if not len(known) or not len(found.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
    met = known[at] == found.hashes
    sentence, word = np.divmod(np.unique(found.sentence[met] * len(known) + at[met]), len(known))
    return sentence, word


def _telling_words(labelled: DataFrame) -> np.ndarray:
    """Hashes of the words that are clearly more common in toxic documents than in others."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = split(block.column("text"))[1]
            pairs = np.unique(np.stack([found.hashes, found.text[found.sentence]]), axis=1)
            toxic = block.column("toxic").to_numpy(zero_copy_only=False)[pairs[1]]
            known, at = np.unique(pairs[0], return_inverse=True)
            counts = [np.bincount(at, weights, len(known)).astype(np.int64) for weights in (toxic, None)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (known, *counts)], names=["word", "toxic", "n"])

    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    counts = labelled.mapInArrow(count, "word long, toxic long, n long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    telling = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_LIFT * share * F.col("n")))
    return np.sort(np.array([r.word for r in telling.select("word").collect()], np.int64))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to documents with columns `text` and `toxic` (0 or 1), which must be a bounded number.

    Weights are fitted by gradient steps with an absolute penalty, which keeps only words that earn
    their weight. Without toxic documents every sentence gets a probability near 0.
    """
    known = _telling_words(labelled)
    shared = labelled.sparkSession.sparkContext.broadcast(known)

    def start():
        def features(texts: pa.Array) -> list[pa.Array]:
            found = split(texts)[1]
            sentence, word = _known_words(shared.value, found)
            offsets = pa.array(np.searchsorted(found.text[sentence], np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (word, sentence)]
            return [pa.array(np.bincount(found.text, minlength=len(texts))), *lists]

        return features

    rows = add_columns(labelled.select("text", "toxic"), "text", "n long, words array<long>, sentences array<long>", start, drop=("text",)).collect()
    toxic = np.array([r.toxic for r in rows], np.float64)
    doc = np.repeat(np.arange(len(rows)), [len(r.words) for r in rows])
    word = np.array([w for r in rows for w in r.words], np.int64)
    sentence = np.array([s for r in rows for s in r.sentences], np.int64)
    (of, _), sentence = np.unique(np.stack([doc, sentence]), axis=1, return_inverse=True) if len(doc) else (np.zeros((2, 0), np.int64), doc)
    plain = np.array([r.n for r in rows], np.float64) - np.bincount(of, minlength=len(rows))

    weights = np.zeros(len(known) + 1)  # the last is the bias
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1 if toxic.any() else 1):
        score = weights[-1] + np.bincount(sentence, weights[word], len(of))
        total = np.bincount(of, np.logaddexp(0, score), len(rows)) + plain * np.logaddexp(0, weights[-1])
        slope = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        each = slope[of] / (1 + np.exp(-score))
        bias = each.sum() + (slope * plain).sum() / (1 + np.exp(-weights[-1]))
        gradient = np.append(np.bincount(word, each[sentence], len(known)), bias) / len(rows)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        rate = RATE / (np.sqrt(square / (1 - 0.999**step)) + 1e-5)
        weights -= rate * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - rate[:-1] * PENALTY, 0)
    used = np.flatnonzero(weights[:-1])
    return ToxicityModel(known[used], weights[used], float(weights[-1]))


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `score`, the probability that a document is toxic, and `offending`, its sentences that are so by themselves.

    Null texts and texts without words score 0 and have no sentences. Columns named like the new ones
    are replaced, other columns kept, except those in `drop`.
    """
    read = sent_to_tasks(docs.sparkSession, model)

    def start():
        model = read()

        def score(texts: pa.Array) -> list[pa.Array]:
            data, found = split(texts)
            sentence, word = _known_words(model.words, found)
            sums = np.logaddexp(0, model.bias + np.bincount(sentence, model.weights[word], len(found.text)))
            scores = -np.expm1(-np.bincount(found.text, sums, len(texts)))
            offending: list[list[str]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(-np.expm1(-sums) >= TOXIC):
                offending[found.text[i]].append(data[found.start[i] : found.end[i]].tobytes().decode())
            return [pa.array(scores), pa.array(offending, pa.list_(pa.string()))]

        return score

    return add_columns(docs, text, "score double, offending array<string>", start, drop)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring accuracy, never for training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on about TRAINING_DOCUMENTS of the labelled documents that aren't held out, or on all if they are fewer."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    chosen = about(usable, TRAINING_DOCUMENTS, "doc_id")
    return train(saved(docs.select("doc_id", "text").join(small_or_shuffled(chosen), "doc_id"), "toxicity-labels"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document, with the documents that training never saw marked."""
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    documents = documents.select("doc_id", "text")
    return score_documents(documents, train_on_labels(documents, labels), drop=("text",)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
