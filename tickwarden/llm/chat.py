"""Chat formatting: conversations become text segments, each with a flag that says whether it counts for the loss.

A template states how each role's turns are marked, which of them are learned, and which roles may
follow which; checking the order of turns is then one step of a finite-state machine per turn, with
the last role as its state. Marks that occur inside a text are broken up by an escape character, so
that the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before and after the text of each role's turns; other roles are named between `other` marks.

    `after` lists the roles that may follow each role; "" stands for the start of a conversation.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    learned: frozenset[str]
    after: dict[str, tuple[str, ...]]
    escape: str = "\\"

    @property
    def controls(self) -> list[str]:
        """All marks, longest first."""
        return sorted({m for pair in self.marks.values() for m in pair} | set(self.other), key=lambda m: (-len(m), m))

    def escaped(self, text: Column) -> Column:
        """Double the escape character, and put one behind the first character of every mark."""
        sign = re.escape(self.escape)
        doubled = F.regexp_replace(text, sign, f"{sign}{sign}")
        return F.regexp_replace(doubled, f"(?s)(?={'|'.join(map(re.escape, self.controls))})(.)", f"$1{sign}")

    def unescaped(self, text: str) -> str:
        """The text before escaped()."""
        sign = re.escape(self.escape)
        return re.sub(f"{sign}({sign})?", lambda m: m[1] or "", text)

    def turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, (opening, closing) in self.marks.items():
            if formatted.startswith(opening):
                return role, self.unescaped(formatted[len(opening) : len(formatted) - len(closing)])
        opening, middle, closing = self.other
        role, _, text = formatted[len(opening) : len(formatted) - len(closing)].partition(middle)
        return self.unescaped(role), self.unescaped(text)


INSTRUCTIONS = ChatTemplate(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[/ROLE]", "[END]"),
    learned=frozenset({"assistant"}),
    after={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """The segments of each conversation: `conv_id`, `place` of the turn (from 1), `part`, `text`, `loss`, `in_order`.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are ordered by
    `turn`, null first, and equal ones by role and text. Null texts and roles are empty. `in_order` is
    false for a turn whose role may not follow the one before it; such turns are formatted all the same.
    A null `conv_id` is one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"place": F.row_number().over(order), "before": F.lag("role", 1, "").over(order)})
    allowed = [(F.col("before") == a) & F.col("role").isin(*b) & ((F.col("place") == 1) == F.lit(a == "")) for a, b in template.after.items()]
    in_order = allowed[0]
    for step in allowed[1:]:
        in_order = in_order | step
    first, middle, last = template.other
    opening = F.concat(F.lit(first), template.escaped(F.col("role")), F.lit(middle))
    closing = F.lit(last)
    for role, (a, b) in template.marks.items():
        opening, closing = (F.when(F.col("role") == role, F.lit(x)).otherwise(y) for x, y in ((a, opening), (b, closing)))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.array(
        segment(opening, F.lit(False)),
        segment(template.escaped(F.col("text")), F.col("role").isin(*template.learned)),
        segment(closing, F.lit(False)),
    )
    return rows.select("conv_id", "place", in_order.alias("in_order"), F.posexplode(segments).alias("part", "segment")).select(
        "conv_id", "place", "part", "segment.text", "segment.loss", "in_order"
    )


def conversation_digests(segments: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back and digest them: turns, text under the loss flag, and length.

    Each task reads its conversations segment by segment in order and keeps only running digests, so
    a conversation of any length needs the memory of one turn.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = turn = None
        rows: list[dict] = []

        def end_turn() -> None:
            role, text = template.turn("".join(text for text, _ in turn))
            current["turns"].update(f"{role}\n{text}\n".encode())
            current["n_turns"] += 1

        current: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["conv_id"], row["place"])
                if turn is not None and key != place:
                    end_turn()
                    turn = None
                if conversation is None or row["conv_id"] != conversation[0]:
                    rows += [current] if current else []
                    conversation = (row["conv_id"],)
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                turn, place = [*(turn or []), (row["text"], row["loss"])], key
                current["formatted_chars"] += len(row["text"])
                current["in_order"] &= row["in_order"]
                if row["loss"]:
                    learned = template.unescaped(row["text"])
                    current["loss_chars"] += len(learned)
                    current["loss"].update(learned.encode())
            yield _digest_rows(rows)
            rows = []
        if turn is not None:
            end_turn()
            yield _digest_rows([current])

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )


def _digest_rows(rows: list[dict]) -> pa.RecordBatch:
    columns = {
        "conv_id": ([r["conv_id"] for r in rows], pa.int64()),
        "n_turns": ([r["n_turns"] for r in rows], pa.int64()),
        "turns_sha256": ([r["turns"].hexdigest() for r in rows], pa.string()),
        "loss_chars": ([r["loss_chars"] for r in rows], pa.int64()),
        "loss_sha256": ([r["loss"].hexdigest() for r in rows], pa.string()),
        "formatted_chars": ([r["formatted_chars"] for r in rows], pa.int64()),
        "in_order": ([r["in_order"] for r in rows], pa.bool_()),
    }
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns.values()], names=list(columns))
