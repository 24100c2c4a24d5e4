"""Operators run on workers that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
)

def imports(batches):
    import importlib.util
    for batch in batches:
        batch["found"] = importlib.util.find_spec("tickwarden") is not None
        yield batch

assert not spark.range(1).selectExpr("id", "false AS found").mapInPandas(imports, "id long, found boolean").first().found
sys.path.insert(0, sys.argv[1])
from tickwarden.llm import centroids, contamination, inner_products, secrets, toxicity

# Made-up texts.
text = "one two three four five six seven eight nine ten eleven"
docs = spark.createDataFrame([(i, f"{text} {i}", i % 2) for i in range(8)], "doc_id long, text string, toxic int")
vectors = docs.selectExpr("doc_id AS vec_id", "array(int(doc_id), 1) AS vector")
print(
    secrets.find_secrets(docs, secrets.train(secrets.rule_findings(docs))).count(),
    toxicity.score_documents(docs, toxicity.train(docs)).count(),
    contamination.find_benchmark_passages(docs, spark.createDataFrame([("a", text)], "item_id string, text string")).where("size(items) = 1").count(),
    centroids.cluster_vectors(vectors, 2).count(),
    inner_products.highest_products(vectors, "vec_id = 0", 8).count(),
)
"""


def test_workers_without_the_package(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(SCRIPT)
    command = [sys.executable, str(script), str(Path(__file__).parents[2]), str(tmp_path / "shared")]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.split() == ["8", "8", "8", "8", "7"], done.stderr[-3000:]
