"""Fill-in-the-middle transformation: cut texts in three and write the middle last.

Models that are trained on such texts learn to fill a gap from what stands around it. The whole cut is one
regular expression for each row: with n units counted and two places drawn from a hash of the document's id,
possessive groups of counted length capture prefix and middle, and the replacement writes them in their new
order. A possessive group never gives back what it took, so matching takes one pass however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit is one character, line ends included.
UNIT = "(?s)."
#: Units are counted in runs of this length first, so that no row needs memory for each of its units.
RUN = 4096

#: The order of the parts in the output, and how to put them back in the order of the text.
FORMS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)", "$2$3$1"),
}


def count_units(text: Column) -> Column:
    """The number of units in a text."""
    runs = F.regexp_count(text, F.lit(f"{UNIT}{{{RUN}}}+"))
    return (runs * RUN + F.regexp_count(F.substring(text, runs * RUN + 1, F.lit(RUN)), F.lit(UNIT))).cast("long")


def fill_in_middle(docs: DataFrame, text: str = "text", id: str = "doc_id", seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Append `n`, `form`, `prefix_chars`, `middle_chars` and `output` to documents.

    Of all texts, `plain` in 100 stay as they are, and of the others `suffix_first` in 100 start with the suffix
    (form spm), the rest with the prefix (psm). Texts that are empty or hold one of the marks stay plain, as do
    those without an id to draw from; a null text counts as empty. `prefix_chars` and `middle_chars` are
    null for plain texts. Draws depend on seed and id alone, so repeated rows give the same output. Input
    columns named like the new ones are replaced, others kept.
    """
    new = ("n", "form", "prefix_chars", "middle_chars", "output")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in new))
    whole = F.coalesce(F.col(text), F.lit(""))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    cut = docs.select(row.alias("row"), whole.alias("whole"), hashed.alias("hashed")).withColumn("n", count_units(F.col("whole")))
    draws = [F.conv(F.substring("hashed", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    ends = [draw % (F.col("n") + 1) for draw in draws[:2]]
    marked = F.col("whole").contains(PREFIX) | F.col("whole").contains(SUFFIX) | F.col("whole").contains(MIDDLE)
    stays = (F.col("n") == 0) | marked | F.col("hashed").isNull() | (draws[2] % 100 >= 100 - plain)
    cut = cut.select(
        "row",
        "whole",
        "n",
        F.when(stays, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.when(~stays, F.least(*ends)).alias("prefix_chars"),
        F.when(~stays, F.greatest(*ends) - F.least(*ends)).alias("middle_chars"),
    )
    parts = F.concat(F.lit("(?s)\\A(.{"), "prefix_chars", F.lit("}+)(.{"), "middle_chars", F.lit("}+)(.*)"))
    order = F.when(F.col("form") == "spm", FORMS["spm"][0]).otherwise(FORMS["psm"][0])
    output = F.when(F.col("form") == "plain", F.col("whole")).otherwise(F.regexp_replace("whole", parts, order))
    return cut.withColumn("output", output).select("row.*", *new)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from output and form alone."""
    back = F.col(output)
    for name, (_, pattern, order) in FORMS.items():
        back = F.when(F.col(form) == name, F.regexp_replace(output, F.lit(pattern), F.lit(order))).otherwise(back)
    return back


def document_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    )
