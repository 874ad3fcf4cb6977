"""Typed readers for the stored tables.

Every table is read with an explicit schema (no inference), so drifting files
fail loudly instead of silently changing types, and Parquet column pruning and
filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BAR_VALUES = "o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE, n BIGINT"

SCHEMAS: dict[str, str] = {
    "stock_bars": f"symbol STRING, t BIGINT, {_BAR_VALUES}, fetched_at TIMESTAMP",
    "option_bars": f"underlying STRING, ticker STRING, t BIGINT, {_BAR_VALUES}",
    "bar_pages": (
        "page_id BIGINT, symbol STRING, multiplier INT, timespan STRING, day DATE, "
        "fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    "chain_pages": (
        "page_id BIGINT, underlying STRING, requested_at TIMESTAMP, status STRING, "
        "results ARRAY<STRUCT<break_even_price: DOUBLE, implied_volatility: DOUBLE, open_interest: BIGINT, "
        "day: STRUCT<change: DOUBLE, change_percent: DOUBLE, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
        "close: DOUBLE, previous_close: DOUBLE, volume: DOUBLE, vwap: DOUBLE, last_updated: BIGINT>, "
        "details: STRUCT<contract_type: STRING, exercise_style: STRING, expiration_date: STRING, "
        "shares_per_contract: INT, strike_price: DOUBLE, ticker: STRING>, "
        "greeks: STRUCT<delta: DOUBLE, gamma: DOUBLE, theta: DOUBLE, vega: DOUBLE>, "
        "last_quote: STRUCT<ask: DOUBLE, ask_size: BIGINT, ask_exchange: INT, bid: DOUBLE, bid_size: BIGINT, "
        "bid_exchange: INT, midpoint: DOUBLE, last_updated: BIGINT, timeframe: STRING>, "
        "underlying_asset: STRUCT<ticker: STRING, price: DOUBLE, change_to_break_even: DOUBLE, "
        "last_updated: BIGINT, timeframe: STRING>>>, next_url STRING"
    ),
    "listed_chain": (
        "as_of DATE, symbol STRING, expiration DATE, option_type STRING, contract_symbol STRING, strike DOUBLE"
    ),
    "vendor_pcr": "symbol STRING, x STRING, value DOUBLE",
    "slot_files": "file_id BIGINT, path STRING, modified_at TIMESTAMP, body STRING",
    "universes": "universe STRING, symbol STRING",
    "holidays": "date DATE, name STRING",
    "strategies": "strategy STRING, alert_type STRING, side STRING, horizon STRING, enabled BOOLEAN",
    "model_config": "config_id BIGINT, week DATE, strategy STRING, target_value DOUBLE, loaded_at TIMESTAMP",
    "experiments": (
        "run_id BIGINT, strategy STRING, features STRING, num_features INT, gross_accuracy DOUBLE, "
        "median_gross_accuracy DOUBLE, median_tp DOUBLE, tp_avg DOUBLE"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def read_key_list(spark: SparkSession, path: str, universe: str) -> DataFrame:
    """A ticker list stored as CSV: the first column of every row after the first data row.

    Returns (universe, symbol) rows ready for ``operators.universes.members``;
    the skipped row is identified by its position in the file, never by value.
    """
    raw = spark.read.option("header", "true").csv(path)
    first = raw.columns[0]
    numbered = raw.select(F.col(f"`{first}`").alias("symbol"), F.monotonically_increasing_id().alias("_pos"))
    first_row = numbered.select(F.min("_pos")).scalar()
    return numbered.filter(F.col("_pos") > first_row).select(F.lit(universe).alias("universe"), "symbol")
