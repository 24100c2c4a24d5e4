"""Which landed lines count as one JSON object, against Python's own parser."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tickwarden.functions.json import field_text, parse_object
from tickwarden.session import configure

# Made-up lines, most of them damaged.
LINES = [
    '{"a": 1}', ' {"a": "x"} ', '{}', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}]', '{"a": 1}}', "{'a': 1}", '{"a": {"b": 1, "b": 2}}',
    '{"a": 1, "a": 2}', '{"a": NaN}', '{"a": 1},"x":2', '{"a": 1', '[{"a": 1}]', '1', '"a"', 'null', '', ' ', '{"a": null}', '{"a": "é\\u00e9"}', 'x{"a": 1}',
]


def _parsed(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("barrier", [False, True])
def test_objects_only(spark, barrier):
    configure(spark)
    rows = spark.createDataFrame([(i, line) for i, line in enumerate([*LINES, None])], "i int, line string")
    obj = F.explode(F.array(parse_object(F.col("line")))) if barrier else parse_object(F.col("line"))
    got = {r.i: (r.bad, r.a) for r in rows.select("i", obj.alias("o")).select("i", F.col("o").isNull().alias("bad"), field_text(F.col("o"), "a").alias("a")).collect()}
    assert got[len(LINES)] == (True, None)
    for i, line in enumerate(LINES):
        want = _parsed(line)
        assert got[i][0] == (want is None), line
        if want is not None and isinstance(want.get("a"), str):
            assert got[i][1] == want["a"]
