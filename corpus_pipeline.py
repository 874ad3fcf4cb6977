"""From raw documents to encoded training text: quality, duplicates, benchmark passages, tokens.

Every stage takes (spark, docs, sf_dir) and works on all documents that its
predecessor kept. Its result is written as Parquet and read again for the next one.

A document is a row: rows that share an id but differ are judged each by its own text, and
so are rows without an id. A null text counts as empty. Of rows that are repeated whole,
one is left after the exact duplicates; the last stage also encodes empty texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_pairs, queries
from tickwise.llm.decontamination import find_passages
from tickwise.llm.exact_duplicates import exact_duplicates
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.quality_rules import score_quality
from tickwise.llm.storage import stored
from tickwise.sources.tables import table_path

ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds what tells rows apart: the id, rows without one last, and a hash of all columns."""
    missing = F.col("doc_id").isNull()
    number = F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType))
    return docs.withColumn(ROW, F.struct(missing.alias("no_id"), number.alias("id"), F.xxhash64(*docs.columns).alias("content")))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows that are not among ``dropped``."""
    return rows.join(dropped.select(ROW).distinct().transform(stored), ROW, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble scores as poor; it learns from all labels."""
    rows = _with_row(docs)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    scored = score_quality(rows, rows.select("doc_id", ROW).join(labels, "doc_id"), id_col=ROW, whole=True)
    return scored.filter("predicted = 1").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that agree but for white space, keep the longest, then the one with the smallest id."""
    rows = _with_row(docs)
    judged = exact_duplicates(rows, id_col=ROW).select(ROW, "kept").transform(stored)
    left = _without(rows, judged.filter("NOT kept"))
    # Rows that are repeated whole were kept together: one of them stays.
    repeated = judged.filter("kept").groupBy(ROW).count().filter("count > 1").select(ROW).transform(stored)
    once = left.join(repeated, ROW, "left_semi").dropDuplicates([ROW])
    return left.join(repeated, ROW, "left_anti").unionByName(once).drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every class of near duplicates, keep the document with the smallest id."""
    rows = _with_row(docs)
    return _without(rows, near_duplicates(rows, id_col=ROW).filter(F.col(ROW) != F.col("class_id"))).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = _with_row(docs)
    return _without(rows, find_passages(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col=ROW)).drop(ROW)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, packed as unsigned 32-bit integers."""
    return byte_pairs.encode(docs, queries.vocabulary_path())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
