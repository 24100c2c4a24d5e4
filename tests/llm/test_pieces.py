"""Encoding by distinct chunks gives what the library gives for whole texts."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

from tickwarden.llm import pieces

#: Made-up texts with runs of spaces, literal markers, line ends, unknown characters and control strings.
ODD = [None, "", " ", "   ", "a", " a", "a ", "  a  b\n\n c\t", "▁", "a▁b", "a▁ b", " ▁▁ x", "</s> <s>", "\x00  é漢字 🙂🙂", "　x", "näive"]


def _check(spark, texts):
    model = pieces.read_model()
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, body string, IDS string")
    got = {r.id: r for r in pieces.encode_texts(rows, model, "body").collect()}
    library = SentencePieceProcessor(model_proto=model)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i].ids == ids and got[i].decoded == library.decode(ids) and got[i].body == text


def test_odd_texts(spark):
    _check(spark, [*ODD, *ODD, "word  " * 50_000])
    assert pieces.encode_texts(spark.createDataFrame([], "text string"), pieces.read_model()).count() == 0


def test_real_texts(spark, data_dir):
    _check(spark, [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()])


def test_table_starts_anew(spark, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHUNKS", 1)
    _check(spark, ["a b c", "c b a", "d"] * 20)


def test_other_models_get_whole_texts():
    spec = pieces.sentencepiece_model_pb2.ModelProto.FromString(pieces.read_model())
    assert pieces.splits_at_spaces(spec.SerializeToString())
    spec.pieces.add(piece="a▁b")
    assert not pieces.splits_at_spaces(spec.SerializeToString())
