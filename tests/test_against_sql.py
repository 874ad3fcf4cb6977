"""Spark jobs against independent SQL statements in DuckDB, on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches, duck
from tickwise.plans import options, signals, stock


SIGNAL_CASES = [
    ("feature_scaling", stock.FEATURE_SCALING_SQL, ["symbol", "t"]),
    ("seasonal_decomposition", stock.SEASONAL_DECOMPOSITION_SQL, ["symbol", "t"]),
    ("abnormal_volatility", stock.ABNORMAL_VOLATILITY_SQL, ["symbol", "t"]),
    ("autocorrelation", stock.AUTOCORRELATION_SQL, ["symbol", "lag"]),
    ("volume_cycles", stock.VOLUME_CYCLES_SQL, ["symbol", "t"]),
    ("period_detection", stock.PERIOD_DETECTION_SQL, ["symbol"]),
]


@pytest.mark.parametrize("name,sql,key", SIGNAL_CASES, ids=[c[0] for c in SIGNAL_CASES])
def test_signal_jobs_match_sql_statement(spark, data_root, name, sql, key):
    from tickwise.plans import signals
    base = os.path.join(data_root, "sf0.01")
    assert_matches(getattr(signals, name)(spark, base), duck(base), sql, key, rel=1e-7, abs_tol=1e-7)


def test_contract_grid_matches_sql_statement(spark, data_root):
    # The grid is large by definition (strikes x expiries x sides per symbol-day): compare on the smallest tables.
    base = os.path.join(data_root, "sf0.001")
    n = assert_matches(options.contract_grid(spark, base), duck(base), options.CONTRACT_GRID_SQL, ["date", "ticker"])
    assert n > 0
