"""Benchmark decontamination: find the words of documents that repeat a passage of a benchmark item.

Every run of ten words of an item is a window (an item of fewer words is one window). A document
contains a window if its words occur there in the same order, so each of a window's words must be
in the document, and looking for the rarest one is enough. Words are therefore ordered by how often
they occur in all documents; each window is filed under its rarest word and that word's place in it.
A document's words are joined with this index; the place gives the one position where the
window can lie, which must be inside the document and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bytetext import ALPHANUMERIC, blocks, word_hashes
from tickwarden.llm.tasks import add_columns, saved, sent_to_tasks

WINDOW_WORDS = 10
#: Windows whose index is sent to every executor at once (about 130 bytes each); more take further passes.
PASS_WINDOWS = 500_000


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of each item: `item`, `words` (array of word hashes)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, first = word_hashes(block.column("text"), ALPHANUMERIC)
            hashes, names, windows = hashes.view(np.int64), [], []
            for name, a, b in zip(block.column("item").to_pylist(), first[:-1], first[1:], strict=True):
                for i in range(a, max(a + 1, b - WINDOW_WORDS + 1) if b > a else a):
                    names.append(name)
                    windows.append(hashes[i : min(b, i + WINDOW_WORDS)])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(windows, pa.list_(pa.int64()))], ["item", "words"])

    return items.mapInArrow(run, "item string, words array<long>").distinct()


def word_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the given words (sorted hashes) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known), np.int64)
        for block in blocks(batches, "text"):
            hashes, _ = word_hashes(block.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, hashes.view(np.int64)), len(known) - 1)
            counts += np.bincount(at[known[at] == hashes.view(np.int64)], minlength=len(known))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], names=["word", "n"])

    counts = np.zeros(len(words), np.int64)
    for word, n in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").sum("n").toLocalIterator():
        counts[word] = n
    return counts


class WindowIndex:
    """Windows filed under their rarest word, as arrays sorted by that word."""

    def __init__(self, windows: list[tuple[str, list[int]]], words: np.ndarray, counts: np.ndarray):
        self.length = np.array([len(w) for _, w in windows], np.int64)
        self.words = np.zeros((len(windows), WINDOW_WORDS), np.int64)
        for row, (_, w) in zip(self.words, windows, strict=True):
            row[: len(w)] = w
        often = counts[np.minimum(np.searchsorted(words, self.words), len(words) - 1)]
        often[np.arange(WINDOW_WORDS) >= self.length[:, None]] = np.iinfo(np.int64).max
        self.place = often.argmin(1)
        rarest = self.words[np.arange(len(windows)), self.place]
        order = np.argsort(rarest, kind="stable")
        self.length, self.words, self.place = self.length[order], self.words[order], self.place[order]
        self.names, items = np.unique(np.array([name for name, _ in windows], object), return_inverse=True)
        self.items = items[order]
        self.keys, self.first = np.unique(rarest[order], return_index=True)
        self.sizes = np.diff(np.append(self.first, len(order)))

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur: the position of their first word, and the window's number."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        position = np.flatnonzero(self.keys[at] == hashes)
        sizes = self.sizes[at[position]]
        window = np.arange(sizes.sum()) + np.repeat(self.first[at[position]] - np.cumsum(sizes) + sizes, sizes)
        position = np.repeat(position, sizes)
        doc = np.searchsorted(first, position, "right") - 1
        start = position - self.place[window]
        inside = (start >= first[doc]) & (start + self.length[window] <= first[doc + 1])
        start, window = start[inside], window[inside]
        for i in range(WINDOW_WORDS):
            same = (i >= self.length[window]) | (hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[window, i])
            start, window = start[same], window[same]
        return start, window


def _find(index: WindowIndex | None, texts: pa.Array) -> list[pa.Array]:
    """For each text its number of words, the places of hit words, and the items hit."""
    hashes, first = word_hashes(texts, ALPHANUMERIC)
    hit, doc, item = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if index and len(hashes):
        start, window = index.occurrences(hashes.view(np.int64), first)
        n = len(hashes) + 1
        cover = np.bincount(start, minlength=n) - np.bincount(start + index.length[window], minlength=n)
        hit = np.flatnonzero(np.cumsum(cover))
        found = (np.searchsorted(first, start, "right") - 1) * len(index.names) + index.items[window]
        doc, item = np.divmod(np.unique(found), len(index.names))
    place = hit - first[np.searchsorted(first, hit, "right") - 1]
    lists = lambda at, values: pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)
    return [
        pa.array(np.diff(first), pa.int64()),
        lists(np.searchsorted(hit, first), pa.array(place, pa.int32())),
        lists(np.searchsorted(doc, np.arange(len(first))), pa.array(index.names[item] if index else [], pa.string())),
    ]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `n_words`, `hit_words` (places of words inside benchmark windows) and `items` (ids with windows there).

    `items` has columns `item_id` and `text`; ids are handled as text, and the new column is sorted
    that way. Words are runs of letters, digits and characters above ASCII, A-Z lower-cased. Null and
    empty texts have no words; items without words match nothing, those with a null id are left out,
    and repeated ones count once. Input columns named like the new ones are replaced, others kept,
    except those in `drop`.
    """
    named = items.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null")
    windows = saved(item_windows(named), "item-windows")
    passes = max(1, -(-windows.count() // PASS_WINDOWS))
    found = docs
    for i in range(passes):
        part = [(r.item, r.words) for r in windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == i).collect()]
        index = None
        if part:
            words = np.unique(np.array([w for _, ws in part for w in ws], np.int64))
            index = WindowIndex(part, words, word_counts(docs.select(F.col(text).alias("text")), words))
        read = sent_to_tasks(docs.sparkSession, index)

        def start(read=read):
            index = read()
            return lambda texts: _find(index, texts)

        columns = f"n_words long, hit_words_{i} array<int>, items_{i} array<string>"
        found = add_columns(found, text, columns, start, drop if i == passes - 1 else ())
    for name in ("hit_words", "items"):
        parts = [f"{name}_{i}" for i in range(passes)]
        found = found.withColumn(name, F.array_sort(F.array_distinct(F.concat(*parts)))).drop(*parts)
    return found


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Hit words and benchmark items of each document."""
    documents, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_passages(documents.select("doc_id", "text"), items, drop=("text",)).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
