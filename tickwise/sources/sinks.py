"""Partitioned, idempotent writers.

Jobs overwrite only the partitions present in their output (dynamic partition
overwrite), so a rerun of one date or slot replaces exactly that data and a
backfill of missing days never touches what is already stored.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                      cluster: bool = True) -> None:
    """Overwrite the partitions of ``path`` that ``df`` holds, leaving the others.

    With ``cluster`` the rows are rebalanced by the partition columns before
    writing: each output partition is written by few tasks instead of one
    small file per task, and adaptive execution splits a partition that holds
    a large share of the rows (a hot key) across several tasks.
    """
    if cluster:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .format(fmt)
       .save(path))


def append_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    df.write.mode("append").partitionBy(*partition_by).format(fmt).save(path)


def read_if_exists(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """A stored table, or an empty one with the given schema when nothing is stored yet."""
    try:
        df = spark.read.schema(ddl).format(fmt).load(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def stored(df: DataFrame) -> DataFrame:
    """Write the rows as compressed Parquet below the checkpoint folder and read them from there."""
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
