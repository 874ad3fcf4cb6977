"""Exact grouped quantiles against DuckDB's interpolated quantiles, with a dominant group and ties."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickwise.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_duckdb(spark):
    rng = np.random.default_rng(7)
    # Made-up values: group "big" holds most rows, "tie" repeats one value, "one" has a single row.
    frames = [pd.DataFrame({"g": "big", "x": rng.normal(size=5000)}),
              pd.DataFrame({"g": "small", "x": rng.integers(0, 5, size=37).astype(float)}),
              pd.DataFrame({"g": "tie", "x": np.full(11, 2.5)}),
              pd.DataFrame({"g": "one", "x": [4.0]}),
              pd.DataFrame({"g": "nulls", "x": [None, None]})]
    pdf = pd.concat(frames, ignore_index=True)
    rows = [(g, None if pd.isna(x) else float(x)) for g, x in zip(pdf["g"], pdf["x"])]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", (0.25, 0.5, 0.75)).collect()}
    want = duckdb.sql("SELECT g, count(x) n, quantile_cont(x, 0.25) a, quantile_cont(x, 0.5) b, "
                      "quantile_cont(x, 0.75) c FROM pdf WHERE x IS NOT NULL GROUP BY g").fetchall()
    assert set(got) == {w[0] for w in want}
    for g, n, a, b, c in want:
        assert got[g].n == n
        assert [got[g].q_0, got[g].q_1, got[g].q_2] == pytest.approx([a, b, c], rel=1e-12, abs=1e-12)
