"""Routing alerts to model strategies, weekly targets and latest batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import clock


def strategy_routing(alerts: DataFrame, strategies: DataFrame) -> DataFrame:
    """Fan each alert out to every enabled strategy consuming its alert type."""
    s = strategies.filter(F.col("enabled")).select("strategy", "alert_type", "side", "horizon")
    j = alerts.join(s, "alert_type")
    return j.select("strategy", "symbol", "date", "hour", "minute", "alert_type", "side", "horizon", "alert_price")


def weekly_targets(model_config: DataFrame) -> DataFrame:
    """(strategy, week) -> target of the first loaded config row (smallest config id)."""
    return model_config.groupBy("strategy", "week").agg(F.min_by("target_value", "config_id").alias("target_value"))


def with_weekly_target(routed: DataFrame, model_config: DataFrame) -> DataFrame:
    """Routed alerts with their week and the target of its Monday-dated config row (NULL if none)."""
    r = routed.withColumn("week", clock.monday_of_week("date"))
    return r.join(weekly_targets(model_config), ["strategy", "week"], "left")


def weekly_target_config(routed: DataFrame, model_config: DataFrame) -> DataFrame:
    """The target of the Monday-dated config row of each routed alert's week (NULL if none)."""
    return with_weekly_target(routed.select("strategy", "symbol", "date", "hour", "minute"), model_config).select(
        "strategy", "symbol", "date", "hour", "minute", "week", "target_value")


def trade_outcomes(routed: DataFrame, labels: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Sell-by date, best and final move in the traded direction, and whether the week's target was reached.

    ``labels`` are forward labels with ``twoH_end``, one row per symbol and slot;
    ``targets`` has one target per routed alert, unless these carry it themselves. An
    alert without either keeps its row, with nulls.
    """
    slot = ["symbol", "date", "hour", "minute"]
    j = routed.join(labels.drop("alert_price"), slot, "left")
    if targets is not None:
        j = j.join(targets.select("strategy", *slot, "target_value"), ["strategy", *slot], "left")

    def label(kind: str) -> Column:
        names = {"2H": "twoH", "1D": "one", "3D": "three"}
        return F.coalesce(*[F.when(F.col("horizon") == h, F.col(f"{name}_{kind}")) for h, name in names.items()])

    call, put = F.col("side") == "call", F.col("side") == "put"
    sell_by = (F.when(F.col("horizon") == "2H", F.col("twoH_end"))
               .when(F.col("horizon") == "1D", clock.add_weekdays("date", 1))
               .when(F.col("horizon") == "3D", clock.add_weekdays("date", 3)))
    return j.select(
        "strategy", *slot, "side", "horizon", "alert_price", sell_by.alias("sell_by"), "target_value",
        F.when(call, label("max")).when(put, -label("min")).alias("best_move"),
        F.when(call, label("pct")).when(put, -label("pct")).alias("final_move"),
    ).withColumn("target_hit", F.col("best_move") >= F.col("target_value"))


def latest_prediction_batch(routed: DataFrame) -> DataFrame:
    """Each strategy's routed alerts at its most recent slot.

    The latest slot per strategy is a grouped max (one row per strategy), then
    joined back, so no strategy's history is gathered into one task.
    """
    slot = clock.at_minute("date", F.col("hour") * 60 + F.col("minute"))
    r = routed.select("strategy", "symbol", "date", "hour", "minute", "alert_price", slot.alias("_slot"))
    latest = r.groupBy("strategy").agg(F.max("_slot").alias("_slot"))
    return r.join(latest, ["strategy", "_slot"]).select("strategy", "symbol", "date", "hour", "minute", "alert_price")
