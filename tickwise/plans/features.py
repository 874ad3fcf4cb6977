"""Feature-row jobs: one slot's snapshot, the labelled history, model inputs and scoring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import BENCHMARK_SYMBOL, EXCHANGE_TZ
from tickwise.functions import clock
from tickwise.operators import alerts as A
from tickwise.operators import learning as L
from tickwise.operators import routing as RT
from tickwise.operators import snapshot as S
from tickwise.operators import bars as B
from tickwise.operators.universes import members
from tickwise.plans.alerts import trade_labels
from tickwise.plans.stock import load_session_bars
from tickwise.sources import sinks
from tickwise.sources.tables import read_table

LABEL_COLUMNS = ["twoH_max", "twoH_min", "twoH_pct", "fourH_max", "fourH_min", "fourH_pct",
                 "one_max", "one_min", "one_pct", "three_max", "three_min", "three_pct", "complete"]
LABEL_DAYS = 14  # labels of up to eight bars and three weekdays find theirs within so many days
ALERT_KEYS = ["alert_type", "symbol", "date", "hour", "minute"]


def latest_slot(spark: SparkSession, base_dir: str) -> dt.datetime | None:
    """The latest decision slot any session bar has reached, in exchange time; None without bars.

    The latest bar start plus 30 minutes, capped at the day's last slot (15:30).
    Only the stored bar starts are read.
    """
    starts = B.with_local_time(read_table(spark, base_dir, "stock_bars").select("t")).filter(clock.in_session("ts"))
    last = F.max("ts")
    cap = clock.at_minute(F.to_date(last), clock.LAST_SLOT_MINUTE)
    return starts.select(F.least(last + F.expr("INTERVAL 30 MINUTES"), cap)).first()[0]


def _epoch_ms(local: dt.datetime) -> int:
    return int(local.replace(tzinfo=ZoneInfo(EXCHANGE_TZ)).timestamp() * 1000)


def _midnight_ms(day: dt.date) -> int:
    return _epoch_ms(dt.datetime.combine(day, dt.time()))


def feature_snapshot(spark: SparkSession, base_dir: str, slot: str | None = None, lookback_weeks: int = 16,
                     benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Point-in-time feature rows of every symbol at one slot (default: the latest slot).

    Only bars starting before the slot and on the days of the lookback are read: both bounds
    are filters on the stored bar start. The rows equal those of ``labelled_history``.
    """
    at = (dt.datetime.fromisoformat(slot) if slot else latest_slot(spark, base_dir)) or dt.datetime(1970, 1, 1)
    s = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    window = load_session_bars(spark, base_dir, _midnight_ms(at.date() - dt.timedelta(weeks=lookback_weeks)), _epoch_ms(at))
    day_bars = (F.col("date") == F.to_date(s)) & (F.col("ts") <= s - F.expr("INTERVAL 30 MINUTES"))
    return S.feature_rows(window, benchmark, slot_filter=F.col("slot_ts") == s, bar_filter=day_bars,
                          lookback_days=7 * lookback_weeks)


def run_feature_snapshot(spark: SparkSession, base_dir: str, out: str, slot: str | None = None) -> None:
    """Write the slot's rows as that slot's partition (date, hour, minute), replacing only it."""
    sinks.write_partitioned(feature_snapshot(spark, base_dir, slot), out, ["date", "hour", "minute"])


def feature_history(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Feature rows for every slot of every trading day, from full history."""
    return S.feature_rows(load_session_bars(spark, base_dir), benchmark)


def labelled_history(spark: SparkSession, base_dir: str, date_from: dt.date | str | None = None,
                     date_to: dt.date | str | None = None) -> DataFrame:
    """Feature rows with forward labels for every slot; rows without any forward bar are dropped.

    For a range of dates (``date_to`` excluded), only its bars are read, the lookback
    before it and ``LABEL_DAYS`` after it. The rows are the same as without a range,
    but for symbols that trade fewer than eight bars in the days after a slot.
    """
    start, end, wanted = None, None, F.lit(True)
    if date_from:
        first = dt.date.fromisoformat(str(date_from))
        start, wanted = _midnight_ms(first - dt.timedelta(days=A.HISTORY_DAYS)), F.col("date") >= F.lit(first)
    if date_to:
        last = dt.date.fromisoformat(str(date_to))
        end, wanted = _midnight_ms(last + dt.timedelta(days=LABEL_DAYS)), wanted & (F.col("date") < F.lit(last))
    session = load_session_bars(spark, base_dir, start, end)
    limits = {"slot_filter": wanted, "bar_filter": wanted} if date_from or date_to else {}
    labels = A.forward_labels(session).drop("alert_price").filter(wanted & F.col("twoH_max").isNotNull())
    holidays = read_table(spark, base_dir, "holidays").select("date")
    out = S.feature_rows(session, **limits, slot_columns=labels.join(holidays, "date", "left_anti"))
    return out.select("date", *[c for c in out.columns if c != "date"])


def missing_spans(spark: SparkSession, base_dir: str, stored: DataFrame, date_from: dt.date | str | None = None,
                  date_to: dt.date | str | None = None) -> list[tuple[dt.date, dt.date]]:
    """Spans (first, day after last) of the trading days that ``stored`` has no rows of.

    Spans whose lookbacks overlap are one, so that no bar is read twice.
    """
    t = read_table(spark, base_dir, "stock_bars").agg(F.min("t"), F.max("t")).select(
        *[F.to_date(clock.epoch_ms_to_local(c)) for c in ("min(t)", "max(t)")]).first()
    if t[0] is None:
        return []
    first = dt.date.fromisoformat(str(date_from)) if date_from else t[0]
    last = dt.date.fromisoformat(str(date_to)) - dt.timedelta(days=1) if date_to else t[1]
    # One row per calendar day at most.
    done = {r[0] for r in stored.select("date").union(read_table(spark, base_dir, "holidays").select("date")).distinct().collect()}
    days = [max(first, t[0]) + dt.timedelta(days=i) for i in range((min(last, t[1]) - max(first, t[0])).days + 1)]
    spans: list[tuple[dt.date, dt.date]] = []
    for day in (d for d in days if d.weekday() < 5 and d not in done):
        if spans and (day - spans[-1][1]).days <= A.HISTORY_DAYS:
            spans[-1] = (spans[-1][0], day + dt.timedelta(days=1))
        else:
            spans.append((day, day + dt.timedelta(days=1)))
    return spans


def run_labelled_history(spark: SparkSession, base_dir: str, out: str, date_from: dt.date | str | None = None,
                         date_to: dt.date | str | None = None) -> None:
    """Write labelled rows partitioned by date, computing only dates that are not stored yet (resumable)."""
    stored = sinks.read_if_exists(spark, out, "date DATE, symbol STRING")
    for first, end in missing_spans(spark, base_dir, stored, date_from, date_to):
        rows = labelled_history(spark, base_dir, first, end).join(stored.select("date").distinct(), "date", "left_anti")
        sinks.write_partitioned(rows, out, ["date"])


def filter_level_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward returns by tenth of each screening measure over all labelled slots, to choose alert thresholds."""
    return A.outcomes_by_level(labelled_history(spark, base_dir))


def slot_measure_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of volatility ratios and screening measures over all labelled slots, by hour and universe."""
    return A.describe_measures(labelled_history(spark, base_dir), members(read_table(spark, base_dir, "universes")))


def alert_feature_rows(spark: SparkSession, base_dir: str, universe: str = "trend",
                       feats: DataFrame | None = None) -> DataFrame:
    """Feature rows of the universe's alerts, one per (alert_type, symbol, slot).

    Alerts are the feature rows passing a threshold screen (the slot alert
    rows are a subset of the feature rows), so no second slot pipeline runs.
    """
    m = members(read_table(spark, base_dir, "universes")).filter(F.col("universe") == universe).select("symbol")
    if feats is None:
        # Other symbols than the universe's and the benchmark have no part in these rows.
        needed = m.union(spark.createDataFrame([(BENCHMARK_SYMBOL,)], "symbol string"))
        feats = S.feature_rows(load_session_bars(spark, base_dir).join(needed, "symbol", "left_semi"))
    return feats.join(m, "symbol", "left_semi").select("*", F.explode("alert_types").alias("alert_type"))


def model_input_vectors(spark: SparkSession, base_dir: str, universe: str = "trend") -> DataFrame:
    """The ordered model input columns for every alert of the universe."""
    return S.model_inputs(alert_feature_rows(spark, base_dir, universe), ALERT_KEYS)


def train_classifier(labelled: DataFrame, target: float) -> PipelineModel:
    """A logistic model over the model inputs, labelled by twoH_pct > target (missing inputs as 0)."""
    x = S.model_inputs(labelled, ["twoH_pct"]).fillna(0.0).fillna(0)
    x = x.withColumn("label", (F.col("twoH_pct") > target).cast("double"))
    assembler = VectorAssembler(inputCols=S.MODEL_INPUT_COLUMNS, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(x)


Classifier = PipelineModel | Callable[[], Callable[[np.ndarray], np.ndarray]]


def predicted(model: Classifier) -> Column:
    """The probability column of a model from outside Spark, applied to batches of rows; missing inputs are 0.

    ``model`` is called once in every Python worker and returns the function that maps a
    matrix, one row of ordered inputs for each alert, to their probabilities.
    """
    columns = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in S.MODEL_INPUT_COLUMNS]
    predict = predict_batch_udf(model, return_type=T.DoubleType(), batch_size=4096, input_tensor_shapes=[[len(columns)]])
    return predict(F.array(*columns))


def score_alerts(spark: SparkSession, base_dir: str, model: Classifier | None = None,
                 universe: str = "trend") -> DataFrame:
    """Score gainer and loser alerts for each routed enabled strategy, with the week's target.

    ``model`` is a Spark ML pipeline or any function that ``predicted`` takes. Without
    one, a pipeline is trained on the labelled history against the mean configured
    target, so the job runs end to end on stored tables.
    """
    session = load_session_bars(spark, base_dir)
    labels = A.forward_labels(session).select("symbol", "date", "hour", "minute", "twoH_pct") if model is None else None
    # Training and scoring read the same feature rows: store them once, with the columns that either needs.
    feats = S.feature_rows(session, slot_columns=labels)
    wanted = {"symbol", "date", "alert_types", "volatility", "twoH_pct", *S.MODEL_INPUT_COLUMNS}
    feats = sinks.stored(feats.select(*[c for c in feats.columns if c in wanted]))
    rows = alert_feature_rows(spark, base_dir, universe, feats).filter(
        F.col("alert_type").isin("cdvol_gainers", "cdvol_losers"))
    config = read_table(spark, base_dir, "model_config")
    if model is None:
        target = config.agg(F.avg("target_value")).first()[0] or 0.0
        model = train_classifier(feats.filter(F.col("twoH_pct").isNotNull()), float(target))
    vectors = S.model_inputs(rows, [*ALERT_KEYS, "volatility"])
    if isinstance(model, PipelineModel):
        vectors, probability = model.transform(vectors.fillna(0.0).fillna(0)), vector_to_array("probability")[1]
    else:
        probability = predicted(model)
    scored = vectors.select(*ALERT_KEYS, "volatility.*", probability.alias("classifier_prediction"))
    strategies = read_table(spark, base_dir, "strategies").filter(F.col("enabled")).select("strategy", "alert_type")
    routed = scored.join(strategies, "alert_type")
    week = clock.monday_of_week("date")
    targets = RT.weekly_targets(config)
    out = routed.withColumn("week", week).join(targets, ["strategy", "week"], "left")
    recent = clock.at_minute("date", F.col("hour") * 60 + F.col("minute")).cast("timestamp")
    return out.select("strategy", "symbol", recent.alias("recent_date"), "classifier_prediction",
                      "return_vol_5D", "return_vol_10D", F.col("target_value").alias("target_pct"))


def run_score_alerts(spark: SparkSession, base_dir: str, out: str, model: Classifier | None = None) -> None:
    """Write predictions partitioned by strategy, date and slot."""
    df = score_alerts(spark, base_dir, model).withColumn("date", F.to_date("recent_date"))
    df = df.withColumn("slot", F.date_format("recent_date", "HHmm"))
    sinks.write_partitioned(df, out, ["strategy", "date", "slot"])


def walk_forward_scores(spark: SparkSession, base_dir: str, universe: str = "trend") -> DataFrame:
    """Every strategy's alerts, scored by a model that is trained each month on the alerts settled before it."""
    slot = ["symbol", "date", "hour", "minute"]
    inputs = F.array(*[F.col(c).cast("double") for c in S.MODEL_INPUT_COLUMNS])
    # Alerts are routed and scored from the same feature rows: compute them once.
    alerts = alert_feature_rows(spark, base_dir, universe).select(*slot, "alert_type", "alert_price", inputs.alias("inputs")).checkpoint(eager=True)
    routed = RT.with_weekly_target(RT.strategy_routing(alerts, read_table(spark, base_dir, "strategies")),
                                   read_table(spark, base_dir, "model_config"))
    outcomes = RT.trade_outcomes(routed.drop("week"), trade_labels(spark, base_dir, universe))
    return L.walk_forward(outcomes.join(alerts.select(*slot, "inputs").dropDuplicates(slot), slot), len(S.MODEL_INPUT_COLUMNS))


def run_walk_forward(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write the scores by strategy, and beside them accuracy and true positives of every strategy and month."""
    scored = walk_forward_scores(spark, base_dir).checkpoint(eager=True)
    sinks.write_partitioned(scored, f"{out}/scores", ["strategy"])
    sinks.write_partitioned(L.accuracy_by_month(scored), f"{out}/accuracy", ["strategy"])
