"""Formatted conversations hold no stray marks and read back exactly. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from tickwarden.llm.chat import INSTRUCTIONS, conversation_digests, format_conversations

ROWS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi \\ there"),
    (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (-1, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 0, "assistant", "<<s>[\\INST] \\\\[/SYS][ROLE]é🙂\n"), (2, 1, "assistant", None), (2, 2, "tool[/ROLE]x", "42"), (2, 2, None, ""),
    (3, 0, "system", "s"), (3, None, "user", "first"), (3, 1, "user", "u"), (3, 1, "user", "u"),
    (4, 0, "system", ""), (4, 1, "user", "[IN" + "ST]" * 50_000), (4, 2, "assistant", "done"),
]


def test_read_back(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, place string")
    segments = format_conversations(rows)
    got = {r.conv_id: r for r in conversation_digests(segments).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {r[0] for r in ROWS}:
        turns = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in ROWS if c == conv))
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert {c for c, r in got.items() if r.in_order} == {1, -1, 4}
    for r in segments.where("part = 1").collect():
        assert not re.search("|".join(map(re.escape, INSTRUCTIONS.controls)), r.text)
    assert got[-1].formatted_chars == sum(len(r.text) for r in segments.where("conv_id = -1").collect())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(empty)).count() == 0
