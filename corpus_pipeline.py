"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables), where `tables` is the folder with the tables that training and
benchmarks come from, works on all documents that the stages before it kept, and returns the next ones.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.contamination import find_benchmark_passages
from tickwarden.llm.near_duplicates import near_duplicate_groups
from tickwarden.llm.pieces import encode_texts, read_model
from tickwarden.llm.secrets import find_secrets, rule_findings, train
from tickwarden.llm.tasks import saved, small_or_shuffled
from tickwarden.llm.toxicity import TOXIC, score_documents, train_on_labels


def _own_columns_apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text renamed, so that operators can't replace them."""
    return docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(f"own {i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")))


def _own_columns_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, in their order and under their names."""
    return found.select(*(F.col(c if c in ("doc_id", "text") else f"own {i}").alias(c) for i, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that the toxicity model, trained on the labelled ones among them, doesn't reject."""
    model = train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return _own_columns_back(score_documents(_own_columns_apart(docs), model).where(F.col("score") < TOXIC), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    extra = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(small_or_shuffled(saved(extra, "extra-copies")), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents without passages of benchmark items."""
    found = find_benchmark_passages(_own_columns_apart(docs), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _own_columns_back(found.where(F.size("items") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep all documents, with credentials in their texts replaced."""
    found = find_secrets(_own_columns_apart(docs), train(rule_findings(docs)), drop=("text",), redacted=True)
    length = f"own {docs.columns.index('n_chars')}"
    found = found.withColumn(length, F.when(F.size("secrets") > 0, F.length("redacted").cast("long")).otherwise(F.col(length)))
    return _own_columns_back(found.withColumnRenamed("redacted", "text"), docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_texts(docs, read_model(), drop=("text",)).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents, writing what each stage returns."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
