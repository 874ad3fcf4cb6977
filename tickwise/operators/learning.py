"""A classifier that is trained anew for every month, on what was known before it."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import rnd

MOST = 2.0  # what one input can add to the log-odds before they are averaged


def walk_forward(alerts: DataFrame, inputs: int) -> DataFrame:
    """Score each strategy's alerts of a month with a model of the alerts that were settled before it.

    ``alerts`` has strategy, symbol, date, hour, minute, sell_by, target_hit and ``inputs``,
    an array of as many numbers. Alerts with a known ``target_hit`` and a ``sell_by`` before
    the month count for its model. Returns the keys, ``train_rows``, ``train_hits``, ``target_hit``
    and ``classifier_prediction``, the probability of a hit, which is null unless the model saw hits and misses.

    Each input is taken as normally distributed among hits and among misses (naive Bayes, on a
    scale that tames large values). Such a model is made of counts, sums and squares, so all
    months of all strategies are trained in one pass: sums per month, added up over the
    months before. Inputs overlap, so their evidence is divided by the root of their
    number. A missing input gives no evidence.
    """
    tamed = F.transform("inputs", lambda x: F.signum(x) * F.asinh(F.abs(F.when(~F.isnan(x), x))))
    rows = alerts.withColumns({"month": F.trunc("date", "month"), "inputs": tamed})
    settled = rows.filter(F.col("target_hit").isNotNull()).withColumn("known", F.trunc("sell_by", "month"))
    months = rows.select("strategy", "month").distinct()

    def before(sums: DataFrame, *keys: str) -> DataFrame:
        """Sums over all months before each month."""
        past = months.join(sums, "strategy").filter(F.col("known") < F.col("month"))
        values = [c for c in sums.columns if c not in ("strategy", "known", *keys)]
        return past.groupBy("strategy", "month", *keys).agg(*[F.sum(c).alias(c) for c in values])

    seen = before(settled.groupBy("strategy", "known").agg(F.count(F.lit(1)).alias("train_rows"), F.count_if("target_hit").alias("train_hits")))
    x, sums = F.col("x"), []
    for name, side in (("hit", F.col("target_hit")), ("miss", ~F.col("target_hit"))):
        sums += [F.count(F.when(side, x)).alias(f"n_{name}"), F.sum(F.when(side, x)).alias(f"sum_{name}"), F.sum(F.when(side, x * x)).alias(f"square_{name}")]
    values = settled.select("strategy", "known", "target_hit", F.posexplode("inputs").alias("i", "x")).groupBy("strategy", "known", "i").agg(*sums)

    def spread(name: str) -> Column:
        """struct<mean, variance, log of the variance> of an input among hits or misses; null without two values."""
        n = F.col(f"n_{name}")
        mean = F.try_divide(F.col(f"sum_{name}"), n)
        variance = F.greatest(F.try_divide(F.col(f"square_{name}"), n) - mean * mean, 1e-9 * (1 + mean * mean))
        return F.when(n > 1, F.struct(mean.alias("mean"), variance.alias("variance"), F.log(variance).alias("log")))

    numbers = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("i", "hit", "miss"))), lambda known: F.array(
        *[known[side][name] for side in ("hit", "miss") for name in ("mean", "variance", "log")])))
    model = before(values, "i").select("strategy", "month", "i", spread("hit").alias("hit"), spread("miss").alias("miss")).groupBy(
        "strategy", "month").agg(numbers.alias("model"))
    no_model = F.array_repeat(F.lit(None).cast("double"), 6 * inputs)
    gains = F.arrow_udf(_evidence, "double")("inputs", F.coalesce("model", no_model))
    odds = F.log(F.col("train_hits") / (F.col("train_rows") - F.col("train_hits"))) + gains / math.sqrt(inputs)
    both = (F.col("train_hits") > 0) & (F.col("train_hits") < F.col("train_rows"))
    # There is one model for each strategy and month: every task can hold them, and the alerts with their inputs stay where they are.
    scored = rows.join(F.broadcast(seen), ["strategy", "month"], "left").join(F.broadcast(model), ["strategy", "month"], "left")
    return scored.select(
        "strategy", "symbol", "date", "hour", "minute", F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("train_hits", F.lit(0)).alias("train_hits"), "target_hit",
        F.when(both, rnd(1 / (1 + F.exp(-odds)), 9)).alias("classifier_prediction"))


def _evidence(inputs: pa.Array, model: pa.Array) -> pa.Array:
    """What the inputs of each row add to the log-odds; ``model`` has mean, variance and its log among hits, then among misses."""

    def numbers(lists: pa.Array, *shape: int) -> tuple[np.ndarray, np.ndarray]:
        flat = lists.flatten()
        return flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(shape), flat.is_null().to_numpy(zero_copy_only=False).reshape(shape)

    if not len(inputs):
        return pa.array([], pa.float64())
    x, no_input = numbers(inputs, len(inputs), -1)
    known, unknown = numbers(model, *x.shape, 6)

    def density(mean: np.ndarray, variance: np.ndarray, log: np.ndarray) -> np.ndarray:
        return -0.5 * (log + (x - mean) * (x - mean) / variance)

    with np.errstate(all="ignore"):
        gain = density(*np.moveaxis(known[..., :3], 2, 0)) - density(*np.moveaxis(known[..., 3:], 2, 0))
    gain = np.where(np.isnan(gain), MOST, np.clip(gain, -MOST, MOST))
    return pa.array(np.cumsum(np.where(no_input | unknown.any(axis=2), 0.0, gain), axis=1)[:, -1])


def accuracy_by_month(scored: DataFrame) -> DataFrame:
    """Per strategy and month: settled predictions, how many were right, and the share of true positives."""
    positive, hit = F.col("classifier_prediction") >= 0.5, F.col("target_hit")
    judged = scored.filter("target_hit IS NOT NULL AND classifier_prediction IS NOT NULL")
    return judged.groupBy("strategy", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("alerts"), F.avg((positive == hit).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(positive & hit), F.count_if(positive)).alias("true_positives"))
