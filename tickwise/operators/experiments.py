"""Ranking of feature-subset simulation runs and the features they used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_METRICS = (
    ("median_gross_accuracy", "gross_acc_median_rank"),
    ("median_tp", "median_tp_rank"),
    ("tp_avg", "tp_avg_rank"),
    ("gross_accuracy", "gross_acc_rank"),
)
# A feature list is a literal like "['roc', \"TR\"]": quoted names, either quote style.
FEATURE_NAME_PATTERN = r"""['"]([^'"]*)['"]"""


def run_rank_ensemble(experiments: DataFrame) -> DataFrame:
    """Four descending ordinal ranks per strategy (nulls last, ties by run id) and their mean."""
    cols = []
    for metric, name in RANK_METRICS:
        w = Window.partitionBy("strategy").orderBy(F.col(metric).desc_nulls_last(), F.col("run_id").asc())
        cols.append(F.row_number().over(w).alias(name))
    a = experiments.select("strategy", "run_id", *cols)
    mean = sum(F.col(n) for _, n in RANK_METRICS) / float(len(RANK_METRICS))
    return a.select("strategy", "run_id", *[n for _, n in RANK_METRICS], mean.alias("weighted_rank"))


def feature_occurrences(experiments: DataFrame) -> DataFrame:
    """One row per (run, feature occurrence); a name listed twice counts twice."""
    names = F.regexp_extract_all(F.col("features"), F.lit(FEATURE_NAME_PATTERN), 1)
    return experiments.select("strategy", "run_id", F.explode(names).alias("feature")) \
        .select("strategy", "run_id", F.trim("feature").alias("feature"))


def feature_importance_rank(experiments: DataFrame) -> DataFrame:
    ranks = run_rank_ensemble(experiments).select("run_id", "weighted_rank")
    occ = feature_occurrences(experiments).join(ranks, "run_id")
    g = occ.groupBy("strategy", "feature").agg(
        F.avg("weighted_rank").alias("avg_weighted_rank"), F.count(F.lit(1)).alias("runs"))
    w = Window.partitionBy("strategy").orderBy("avg_weighted_rank", "feature")
    return g.select("strategy", "feature", "avg_weighted_rank", "runs", F.row_number().over(w).alias("position"))


def leaderboard(experiments: DataFrame, best_runs: int = 10, top_features: int = 25) -> DataFrame:
    """Mean metrics of each strategy's best runs and its top features in order."""
    ranks = run_rank_ensemble(experiments).select("run_id", "weighted_rank")
    r = experiments.join(ranks, "run_id")
    w = Window.partitionBy("strategy").orderBy("weighted_rank", "run_id")
    best = r.select("*", F.row_number().over(w).alias("_k")).filter(F.col("_k") <= best_runs)
    stats = best.groupBy("strategy").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.avg("num_features").alias("num_features"),
        *[F.avg(m).alias(m) for m in ("gross_accuracy", "median_gross_accuracy", "median_tp", "tp_avg")],
    )
    feats = feature_importance_rank(experiments).filter(F.col("position") <= top_features)
    tops = feats.groupBy("strategy").agg(F.array_sort(F.collect_list(F.struct("position", "feature"))).alias("_f"))
    tops = tops.select("strategy", F.transform("_f", lambda x: x["feature"]).alias("top_features"))
    return stats.join(tops, "strategy", "left").select(
        "strategy", "runs", "num_features", "gross_accuracy", "median_gross_accuracy", "median_tp", "tp_avg",
        F.coalesce("top_features", F.array().cast("array<string>")).alias("top_features"))


def top_feature_union(board: DataFrame) -> DataFrame:
    """Distinct features over all strategies' top lists, with how many strategies list each."""
    e = board.select("strategy", F.explode("top_features").alias("feature"))
    return e.groupBy("feature").agg(F.countDistinct("strategy").alias("strategies"))
