"""Exact duplicates by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

FAN_IN = 16  # runs merged into one in each round
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and the digest of the text without white space.

    Texts are equal when they agree after ASCII white space is deleted. Of equal
    texts the one with the most characters stays, then the one with the smallest id.

    Every partition of the input forms a run: its digests in order, each with the
    best document and the number of documents. In every round, runs meet in groups
    of ``FAN_IN`` and each group merges into one, so a text that fills a third of
    the corpus shrinks to a few rows before its copies come together. Digests only
    count as equal if the lengths of the texts agree too.

    A null text counts as empty; all empty texts are equal. An id of null stays only
    if no equal text has an id. Rows that repeat an id and text share their verdict.
    Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"),
                          F.regexp_replace(text, WHITE_SPACE, "").alias("dense"), F.spark_partition_id().alias("run"))
    digests = digests.select("id", "chars", "run", F.unhex(F.sha2("dense", 256)).alias("digest"),
                             F.octet_length("dense").alias("bytes")).transform(stored)
    runs = digests.select("run", "digest", "bytes", F.lit(1).cast("bigint").alias("n"), F.struct(
        (-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")).alias("best"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
        runs = runs.groupBy("run", "digest", "bytes").agg(F.sum("n").alias("n"), F.min("best").alias("best"))
        left = -(-left // FAN_IN)
        if left == 1:
            break
    merged = runs.select("digest", "bytes", F.col("n").alias("group_size"), "best").transform(stored)
    out = digests.join(merged, ["digest", "bytes"])
    return out.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                      F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
