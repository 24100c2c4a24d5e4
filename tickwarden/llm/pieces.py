"""SentencePiece encoding and decoding of whole texts by a table of distinct chunks.

Where no piece of the model crosses from text into a white-space marker, a text's pieces are
those of its chunks, a chunk being one run of spaces with the word behind it. Each task keeps a
table of the chunks it has met, so that the library segments each distinct chunk once, and joins
their ids back by position. Models for which this doesn't hold get the whole text as one chunk.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickwarden.llm.tasks import add_columns

MARKER = "▁"
#: Chunks that a task remembers before it starts its table anew.
TABLE_CHUNKS = 300_000


def splits_at_spaces(model: bytes) -> bool:
    """Whether every text's pieces are those of its chunks one after another."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    how = spec.normalizer_spec
    plain = how.add_dummy_prefix and how.escape_whitespaces and not how.remove_extra_whitespaces
    merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE and any(piece.piece == MARKER for piece in spec.pieces)
    crossing = any(piece.type == piece.USER_DEFINED or MARKER in piece.piece.lstrip(MARKER) for piece in spec.pieces)
    return plain and merges and not (crossing or how.precompiled_charsmap or spec.trainer_spec.treat_whitespace_as_suffix)


class ChunkTable(dict):
    """Numbers each new chunk; `ids` of the numbered chunks are filled in by segment()."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[str] = []
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk[1:])
        return number

    def segment(self) -> None:
        """Let the library segment the chunks met since the last call; it puts back the first marker itself."""
        ids = [x or [self.processor.piece_to_id(MARKER)] for x in self.processor.encode(self.new, num_threads=1)]
        ends = self.starts[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        self.flat = np.concatenate([self.flat, *(np.array(x, np.int32) for x in ids)])
        self.starts = np.concatenate([self.starts, ends])
        self.new = []


def encode_texts(rows: DataFrame, model: bytes, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `ids` (array<int>), exactly what the library's encode() gives, and `decoded`, its decode(ids).

    No begin or end ids are added. Null and empty texts get an empty array and an empty text.
    Columns named like the new ones are replaced, other columns kept, except those in `drop`.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    chunks = re.compile(" +[^ ]*" if splits_at_spaces(model) else "(?s).+")

    def start():
        processor = SentencePieceProcessor(model_proto=shared.value)
        table = ChunkTable(processor)

        def encode(texts: pa.Array) -> list[pa.Array]:
            if len(table) > TABLE_CHUNKS:
                table.clear()
            # A marker in the text is a space to the library too.
            numbers = [[table[c] for c in chunks.findall(" " + t.replace(MARKER, " "))] if t else [] for t in texts.to_pylist()]
            if table.new:
                table.segment()
            each = np.fromiter((n for row in numbers for n in row), np.int64)
            lengths = np.diff(table.starts)[each]
            ends = np.cumsum(lengths)
            ids = table.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(table.starts[each] - ends + lengths, lengths)]
            of_row = np.cumsum([0, *map(len, numbers)])
            offsets = np.append(0, ends)[of_row]
            decoded = processor.decode([ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())]

        return encode

    return add_columns(rows, text, "ids array<int>, decoded string", start, drop)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32,000-piece BPE model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text that they decode to."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, read_model(model), drop=("text",)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
