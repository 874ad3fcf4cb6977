"""Named ticker lists (universes), cleaned and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_symbol(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def members(universes: DataFrame) -> DataFrame:
    """Distinct (universe, symbol) with symbols trimmed and upper-cased."""
    return universes.select("universe", clean_symbol("symbol").alias("symbol")).distinct()


def universe_members(universes: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Clean members, flagging those that never occur as a traded stock symbol."""
    known = stock_bars.select(clean_symbol("symbol").alias("symbol")).distinct().withColumn("known", F.lit(True))
    j = members(universes).join(known, "symbol", "left")
    return j.select("universe", "symbol", F.coalesce("known", F.lit(False)).alias("known"))


def universe_difference(universes: DataFrame, a: str = "options", b: str = "trend") -> DataFrame:
    """Symbols in universe a but not b ('a_not_b') and the reverse ('b_not_a')."""
    m = members(universes)
    sa = m.filter(F.col("universe") == a).select("symbol")
    sb = m.filter(F.col("universe") == b).select("symbol")
    return (sa.subtract(sb).select(F.lit("a_not_b").alias("direction"), "symbol")
            .unionByName(sb.subtract(sa).select(F.lit("b_not_a").alias("direction"), "symbol")))
