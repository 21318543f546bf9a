"""Predictive views: connect propensity and a callback forecast.

Both train and score on the cluster. The propensity model hashes its
categorical features (no vocabulary is gathered on the driver, so agent ids
of any cardinality are fine) and fits a logistic regression whose gradient is
a distributed tree aggregate. The forecast works on daily aggregates, whose
size is bounded by the calendar, not by the call volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.functions import draw

PROPENSITY_FEATURES = ("hour", "weekday", "language", "agent_id", "retry")


def _propensity_frame(calls: DataFrame, seed: int, test_share: float) -> DataFrame:
    return calls.select(
        "call_id",
        F.col("call_hour").cast("string").alias("hour"),
        F.weekday("call_date").cast("string").alias("weekday"),
        "language",
        "agent_id",
        F.coalesce(F.col("retry_flag").cast("string"), F.lit("unknown")).alias("retry"),
        (F.col("call_outcome") == "connected").cast("double").alias("label"),
        (draw(seed, "call_id", "holdout") < test_share).alias("is_test"),
    )


def connect_propensity_model(
    calls: DataFrame, seed: int = 11, test_share: float = 0.2, num_features: int = 1 << 12, reg: float = 0.01
) -> DataFrame:
    """Fit P(connected | hour, weekday, language, agent, retry) on a seeded
    training share and score every call. Returns call_id, is_test, connected
    (0/1) and p_connect; held-out rows measure the model honestly."""
    frame = _propensity_frame(calls, seed, test_share)
    hasher = FeatureHasher(inputCols=list(PROPENSITY_FEATURES), outputCol="features", numFeatures=num_features,
                           categoricalCols=list(PROPENSITY_FEATURES))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg)
    model = Pipeline(stages=[hasher, lr]).fit(frame.where(~F.col("is_test")))
    scored = model.transform(frame)
    return scored.select(
        "call_id",
        "is_test",
        F.col("label").cast("int").alias("connected"),
        vector_to_array("probability")[1].alias("p_connect"),
    )


def daily_callbacks(calls: DataFrame) -> DataFrame:
    """Callback requests per language and local date, zero-filled between each
    language's first and last date (one row per day: bounded by the calendar)."""
    counts = calls.groupBy("language", "call_date").agg(
        F.count_if(F.col("call_outcome") == "callback_requested").alias("callbacks")
    )
    span = counts.groupBy("language").agg(F.min("call_date").alias("d0"), F.max("call_date").alias("d1"))
    days = span.select("language", F.explode(F.sequence("d0", "d1")).alias("call_date"))
    return days.join(counts, ["language", "call_date"], "left").select(
        "language", "call_date", F.coalesce("callbacks", F.lit(0)).cast("bigint").alias("callbacks")
    )


def callback_outcome_forecast(calls: DataFrame, horizon_days: int = 7, history_weeks: int = 4) -> DataFrame:
    """Forecast daily callback requests per language for the days after the
    history: the mean of the same weekday over the last ``history_weeks``
    weeks (a seasonal-naive average, robust on short histories)."""
    daily = daily_callbacks(calls)
    last = daily.groupBy("language").agg(F.max("call_date").alias("last_date"))
    recent = daily.join(last, "language").where(
        F.col("call_date") > F.date_sub("last_date", 7 * history_weeks)
    )
    by_weekday = recent.groupBy("language", F.weekday("call_date").alias("wd")).agg(
        F.avg("callbacks").alias("forecast_callbacks")
    )
    future = last.select(
        "language", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date")
    ).withColumn("wd", F.weekday("forecast_date"))
    return (
        future.join(by_weekday, ["language", "wd"], "left")
        .select("language", "forecast_date", F.coalesce("forecast_callbacks", F.lit(0.0)).alias("forecast_callbacks"))
        .orderBy("language", "forecast_date")
    )


def forecast_backtest(calls: DataFrame, horizon_days: int = 7, history_weeks: int = 4) -> DataFrame:
    """Hold out each language's last ``horizon_days`` days, forecast them from
    the days before, and report mean absolute errors of the forecast and of
    the plain recent-mean baseline."""
    daily = daily_callbacks(calls)
    cutoff = daily.groupBy("language").agg(F.date_sub(F.max("call_date"), horizon_days).alias("cutoff"))
    marked = daily.join(cutoff, "language")
    history = marked.where(F.col("call_date") <= F.col("cutoff")).where(
        F.col("call_date") > F.date_sub("cutoff", 7 * history_weeks)
    )
    actual = marked.where(F.col("call_date") > F.col("cutoff"))
    seasonal = history.groupBy("language", F.weekday("call_date").alias("wd")).agg(F.avg("callbacks").alias("f"))
    flat = history.groupBy("language").agg(F.avg("callbacks").alias("m"))
    scored = (
        actual.withColumn("wd", F.weekday("call_date"))
        .join(seasonal, ["language", "wd"], "left")
        .join(flat, "language", "left")
    )
    return scored.groupBy("language").agg(
        F.avg(F.abs(F.col("callbacks") - F.coalesce("f", F.lit(0.0)))).alias("forecast_mae"),
        F.avg(F.abs(F.col("callbacks") - F.coalesce("m", F.lit(0.0)))).alias("mean_baseline_mae"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_connect`` on the held-out rows,
    computed by Spark's distributed binary-classification evaluator."""
    test = scored.where(F.col("is_test")).select(F.col("p_connect").alias("score"), F.col("connected").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(test)
