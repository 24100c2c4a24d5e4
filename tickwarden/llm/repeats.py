"""Repeated passages: remove every byte covered by a 200-byte string that also starts somewhere else.

Prefix-free parsing keeps the work in proportion to the distinct text. A rolling hash picks triggers:
the trigger of a 200-byte string is the place of the smallest hash in its first half, so equal strings
have their trigger at the same place, and a run of neighbouring strings with a common trigger forms a
phrase. Equal phrases are found by their fingerprints; all strings of a phrase that occurs twice are
repeated. What is left are phrases that occur once but share the text behind their trigger with other
phrases. Of each such phrase one copy joins a dictionary, grouped by trigger, where its strings are put
in the order of their fingerprints and compared with their neighbours. Only strings that are repeated
or not matter here, so the alphabetical order of a suffix array isn't needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bytetext import EXACT, blocks, prefix_hashes, span_hashes, utf8
from tickwarden.llm.tasks import BROADCAST_ROWS, map_groups, saved

LENGTH = 200
#: Strings of this many bytes behind a trigger are compared first; triggers lie in the bytes before.
SHARED = 100
#: Triggers with more distinct phrases are compared string by string over all tasks.
GROUP_PHRASES = 20_000
_PARSE_BYTES = 200_000


def _triggers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each 200-byte string that lies within one text, and its trigger."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = np.zeros(len(data) + 8, np.uint64)
    gram[: len(data)] = data
    for shift in (1, 2, 4):
        gram = gram[:-shift] | gram[shift:] << np.uint64(8 * shift)
    gram = gram[: len(data)] * np.uint64(0x9E3779B97F4A7C15)
    gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    place = np.uint64((1 << max(20, len(data).bit_length())) - 1)
    least = gram & ~place | np.arange(len(data), dtype=np.uint64)
    width, span = LENGTH - SHARED, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    inside = np.ones(n, bool)
    for end in starts[1:-1].tolist():
        inside[max(0, end - LENGTH + 1) : end] = False
    first = np.flatnonzero(inside)
    return first, (least[first] & place).astype(np.int64)


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each text: first byte, number of strings, and the fingerprints of shared part and phrase."""
    for block in blocks(batches, "text", _PARSE_BYTES):
        data, starts = utf8(block.column("text"))
        first, trigger = _triggers(data, starts)
        if not len(first):
            continue
        new = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (first[1:] != first[:-1] + 1)])
        start, size, trigger = first[new], np.diff(np.append(new, len(first))), trigger[new]
        hashed = prefix_hashes(data, EXACT)
        text = np.searchsorted(starts, start, "right") - 1
        columns = [
            block.column("doc_id").take(pa.array(text)),
            pa.array((start - starts[text]).astype(np.int32)),
            pa.array(size.astype(np.int32)),
            pa.array(span_hashes(hashed, trigger, trigger + SHARED).view(np.int64)),
            pa.array(span_hashes(hashed, start, start + size + LENGTH - 1).view(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "size", "shared", "phrase"])


def _string_hashes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint of each 200-byte string of each piece, with the piece and the place in it."""
    _, offsets, values = pieces.buffers()
    at = np.frombuffer(offsets, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data, at = np.frombuffer(values, np.uint8)[at[0] : at[-1]], at - at[0]
    sizes = np.diff(at) - LENGTH + 1
    piece = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = at[piece] + place
    return span_hashes(prefix_hashes(data, EXACT), first, first + LENGTH), piece, place


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the phrases listed in `places` out of their texts."""
    for batch in batches:
        rows = {name: [] for name in ("shared", "doc_id", "start", "alone", "piece")}
        for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist(), strict=True):
            data = text.as_buffer()
            for p in places:
                for name, value in (("shared", p["shared"]), ("doc_id", doc), ("start", p["start"]), ("alone", p["alone"])):
                    rows[name].append(value)
                rows["piece"].append(data[p["start"] : p["start"] + p["size"] + LENGTH - 1].to_pybytes())
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], names=list(rows))


def _repeated_in_group(table: pa.Table) -> pa.RecordBatch:
    """Runs of strings that occur twice among phrases with a common trigger, for phrases that occur once."""
    table = table.combine_chunks()
    hashes, piece, place = _string_hashes(table.column("piece").chunk(0))
    _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    alone, doc, start = (table.column(c).to_numpy() for c in ("alone", "doc_id", "start"))
    met = np.flatnonzero((counts[at] > 1) & alone[piece])
    new = np.flatnonzero(np.r_[True, met[1:] != met[:-1] + 1] | np.r_[True, piece[met[1:]] != piece[met[:-1]]]) if len(met) else met
    size = np.diff(np.append(new, len(met)))
    first = met[new]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[piece[first]]), pa.array((start[piece[first]] + place[first]).astype(np.int32)), pa.array(size.astype(np.int32))],
        names=["doc_id", "start", "size"],
    )


def _each_string(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of each phrase."""
    for batch in batches:
        if batch.num_rows:
            hashes, piece, place = _string_hashes(batch.column("piece"))
            doc, start, alone = (batch.column(c).to_numpy(zero_copy_only=False)[piece] for c in ("doc_id", "start", "alone"))
            columns = [hashes.view(np.int64), doc, (start + place).astype(np.int32), alone]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "doc_id", "start", "alone"])


def _with_lists(docs: DataFrame, lists: DataFrame, entries: int, how: str) -> DataFrame:
    """Join one list per document to the texts; lists with few entries in total are sent to all executors."""
    return docs.join(F.broadcast(lists) if entries <= 2 * BROADCAST_ROWS else lists, "doc_id", how)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs of 200-byte strings that occur more than once: `doc_id`, `start` of the first, and their number `size`.

    `docs` has a unique long `doc_id` and `text`. Runs of one document don't overlap, but may touch.
    """
    parsed = docs.mapInArrow(_parse, "doc_id long, start int, size int, shared long, phrase long")
    # As a table of its own it leaves Spark free to split the join where one passage is very common.
    common = saved(parsed.groupBy("shared").count().where("count > 1").select("shared"), "shared-parts")
    phrases = saved(parsed.join(common, "shared"), "phrases")
    counts = saved(
        phrases.groupBy("phrase").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "size", "shared")).alias("place")),
        "phrase-counts",
    )
    whole = phrases.join(counts.where("n > 1").select("phrase"), "phrase").select("doc_id", "start", "size")

    groups = counts.groupBy("place.shared").agg(F.count("*").alias("phrases")).where("phrases > 1")
    places = saved(counts.selectExpr("n = 1 AS alone", "place.*").join(groups, "shared"), "phrase-places")
    entries = places.count()

    def pieces(of: DataFrame) -> DataFrame:
        lists = of.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "shared", "alone")).alias("places"))
        return _with_lists(docs, lists, entries, "inner").select("doc_id", "text", "places").mapInArrow(
            _pieces, "shared long, doc_id long, start int, alone boolean, piece binary"
        )

    runs = "doc_id long, start int, size int"
    found = whole.union(map_groups(pieces(places.where(F.col("phrases") <= GROUP_PHRASES)), "shared", _repeated_in_group, runs))
    large = places.where(F.col("phrases") > GROUP_PHRASES)
    if not large.isEmpty():
        strings = saved(pieces(large).mapInArrow(_each_string, "string long, doc_id long, start int, alone boolean"), "strings")
        twice = strings.groupBy("string").count().where("count > 1").select("string")
        found = found.union(strings.where("alone").join(twice, "string").select("doc_id", "start", F.lit(1)))
    return found


#: Sorted runs of strings become the byte spans that they cover; spans that overlap or touch are joined.
_MERGED = f"""aggregate(array_sort(runs), cast(array() AS array<struct<start: int, end: int>>), (done, r) ->
    if(size(done) > 0 and r.start <= element_at(done, -1).end,
       concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start AS start, greatest(element_at(done, -1).end, r.end) AS end))),
       concat(done, array(r))))"""


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of all texts.

    Returns `doc_id`, `removed` (array of start and end, in bytes of the UTF-8 text, end exclusive) and
    `kept` (binary: the remaining bytes; a cut may fall inside a character). Ids must be unique whole
    numbers. Texts of under 200 bytes, null among them, have no repeats; null becomes empty. Rows with a
    null id stay as they are and repeat nothing. Other columns are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = repeated_strings(docs.where("doc_id is not null")).selectExpr("doc_id", f"struct(start, start + size + {LENGTH - 1} AS end) AS run")
    lists = saved(runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs")).selectExpr("doc_id", f"{_MERGED} AS removed"), "repeats")
    entries = lists.agg(F.sum(F.size("removed"))).first()[0] or 0

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            kept = []
            for value, spans in zip(block.column("text"), block.column("removed").to_pylist(), strict=True):
                data, at, parts = value.as_py().encode(), 0, []
                for span in spans:
                    parts.append(data[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("removed"), pa.array(kept, pa.binary())], names=["doc_id", "removed", "kept"])

    spans = "array<struct<start: int, end: int>>"
    rows = _with_lists(docs, lists, entries, "left").selectExpr("doc_id", "text", f"coalesce(removed, cast(array() AS {spans})) AS removed")
    return rows.mapInArrow(cut, f"doc_id long, removed {spans}, kept binary")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of each document: bytes in all, bytes and runs removed, and a digest of what is kept."""
    removed = "aggregate(removed, 0L, (sum, r) -> sum + r.end - r.start)"
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet")).selectExpr(
        "doc_id", f"length(kept) + {removed} AS n_bytes", f"{removed} AS n_removed", "cast(size(removed) AS long) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    )
