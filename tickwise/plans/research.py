"""Research jobs: simulation-run rankings and distribution screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import experiments as E
from tickwise.plans.stock import load_session_bars
from tickwise.sources.tables import read_table

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def run_rank_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.run_rank_ensemble(read_table(spark, base_dir, "experiments"))


def feature_importance_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.feature_importance_rank(read_table(spark, base_dir, "experiments"))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.leaderboard(read_table(spark, base_dir, "experiments"))


def top_feature_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.top_feature_union(leaderboard(spark, base_dir))


def feature_quantiles_approx(spark: SparkSession, base_dir: str, quantiles: tuple[float, ...] = QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of half-hour returns and ranges per symbol.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), merged across tasks, so no group's values are ever gathered.
    """
    s = load_session_bars(spark, base_dir)
    long = s.select("symbol", F.explode(F.array(
        F.struct(F.lit("ret").alias("metric"), (F.try_divide(F.col("c"), F.col("o")) - 1.0).alias("x")),
        F.struct(F.lit("range").alias("metric"), F.try_divide(F.col("h") - F.col("l"), F.col("c")).alias("x")),
    )).alias("m")).select("symbol", "m.metric", "m.x")
    qs = F.array(*[F.lit(q) for q in quantiles])
    g = long.groupBy("symbol", "metric").agg(
        F.percentile_approx("x", qs, accuracy).alias("vals"), F.count("x").alias("n"))
    qarr = F.array(*[F.lit(q) for q in quantiles])
    z = g.select("symbol", "metric", "n", F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value")).alias("z"))
    return z.select("symbol", "metric", F.explode("z").alias("e"), "n").select(
        "symbol", "metric", F.col("e.q").alias("q"), F.col("e.value").alias("value"), "n")


# The same results stated independently in SQL (DuckDB dialect) over the stored tables as views;
# tests compare the jobs above with these statements.
RUN_RANK_ENSEMBLE_SQL = """SELECT strategy, run_id,
  CAST(row_number() OVER (PARTITION BY strategy ORDER BY median_gross_accuracy DESC NULLS LAST, run_id) AS INTEGER)
    AS gross_acc_median_rank,
  CAST(row_number() OVER (PARTITION BY strategy ORDER BY median_tp DESC NULLS LAST, run_id) AS INTEGER) AS median_tp_rank,
  CAST(row_number() OVER (PARTITION BY strategy ORDER BY tp_avg DESC NULLS LAST, run_id) AS INTEGER) AS tp_avg_rank,
  CAST(row_number() OVER (PARTITION BY strategy ORDER BY gross_accuracy DESC NULLS LAST, run_id) AS INTEGER)
    AS gross_acc_rank,
  (row_number() OVER (PARTITION BY strategy ORDER BY median_gross_accuracy DESC NULLS LAST, run_id)
   + row_number() OVER (PARTITION BY strategy ORDER BY median_tp DESC NULLS LAST, run_id)
   + row_number() OVER (PARTITION BY strategy ORDER BY tp_avg DESC NULLS LAST, run_id)
   + row_number() OVER (PARTITION BY strategy ORDER BY gross_accuracy DESC NULLS LAST, run_id)) / 4.0 AS weighted_rank
FROM experiments"""

FEATURE_IMPORTANCE_RANK_SQL = f"""WITH ranks AS ({RUN_RANK_ENSEMBLE_SQL}),
occ AS (
  SELECT e.strategy, e.run_id, trim(unnest(regexp_extract_all(e.features, '[''"]([^''"]*)[''"]', 1))) AS feature
  FROM experiments e
),
g AS (
  SELECT o.strategy, o.feature, avg(r.weighted_rank) AS avg_weighted_rank, count(*) AS runs
  FROM occ o JOIN ranks r USING (run_id) GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY strategy ORDER BY avg_weighted_rank, feature) AS INTEGER) AS position FROM g"""

LEADERBOARD_SQL = f"""WITH ranks AS ({RUN_RANK_ENSEMBLE_SQL}),
imp AS ({FEATURE_IMPORTANCE_RANK_SQL}),
best AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.strategy ORDER BY r.weighted_rank, e.run_id) AS k
  FROM experiments e JOIN ranks r USING (run_id)
),
stats AS (
  SELECT strategy, CAST(count(*) AS INTEGER) AS runs, avg(num_features) AS num_features,
    avg(gross_accuracy) AS gross_accuracy, avg(median_gross_accuracy) AS median_gross_accuracy,
    avg(median_tp) AS median_tp, avg(tp_avg) AS tp_avg
  FROM best WHERE k <= 10 GROUP BY strategy
),
tops AS (SELECT strategy, list(feature ORDER BY position) AS top_features FROM imp WHERE position <= 25 GROUP BY strategy)
SELECT s.*, coalesce(t.top_features, []) AS top_features FROM stats s LEFT JOIN tops t USING (strategy)"""

TOP_FEATURE_UNION_SQL = f"""WITH b AS ({LEADERBOARD_SQL})
SELECT feature, count(DISTINCT strategy) AS strategies FROM (SELECT strategy, unnest(top_features) AS feature FROM b)
GROUP BY feature"""
