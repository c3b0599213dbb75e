"""Scoring models trained on the history itself, with Spark ML logistic regression.

Features are built with DataFrame aggregates, training and scoring run on the
cluster, and only the fitted coefficients live on the driver. Each model uses
data up to its training cutoff only; the held-out AUC is measured on a later
period. Scores are rounded to six decimals so re-runs give identical output.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.bookings import typed_appointments
from chairside.session import checkpoint_root

CHURN_TRAIN_CUTOFF = date(2024, 6, 30)
CHURN_SCORE_CUTOFF = date(2024, 12, 31)
CHURN_HORIZON_DAYS = 180

NO_SHOW_SPLIT = date(2024, 7, 1)
NO_SHOW_SCORE_END = date(2025, 6, 30)

CHURN_FEATURES = [
    "log_recency", "log_visits", "log_tenure", "log_gap", "single_visit", "overdue",
    "visits_90", "visits_365", "log_revenue", "log_avg_revenue",
]
NO_SHOW_FEATURES = [
    "lead_days", "log_lead", "same_day", "hour", "duration", "requested_yes", "requested_known",
    "wd_0", "wd_1", "wd_2", "wd_3", "wd_4", "wd_5", "wd_6",
    "client_prior", "client_prior_ns", "client_ns_rate", "client_prior_cancel",
    "service_ns_rate", "stylist_ns_rate", "known_client",
]


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def churn_features(visits_df: DataFrame, cutoff: date) -> DataFrame:
    """Per-client features from visits on or before ``cutoff`` only."""
    cut = F.lit(cutoff)
    v = visits_df.where(F.col("visit_date") <= cut)
    agg = v.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("visit_date").alias("first"),
        F.max("visit_date").alias("last"),
        F.count_if(F.col("visit_date") > F.date_sub(cut, 90)).alias("visits_90"),
        F.count_if(F.col("visit_date") > F.date_sub(cut, 365)).alias("visits_365"),
        F.sum(F.coalesce("service_revenue", F.lit(0))).cast("double").alias("revenue"),
    )
    recency = F.datediff(cut, "last")
    tenure = F.datediff(cut, "first")
    gap = F.when(F.col("n") > 1, F.datediff("last", "first") / (F.col("n") - 1))
    return agg.select(
        "client_key",
        _log1p(recency).alias("log_recency"),
        _log1p(F.col("n")).alias("log_visits"),
        _log1p(tenure).alias("log_tenure"),
        _log1p(F.coalesce(gap, F.lit(0.0))).alias("log_gap"),
        F.when(F.col("n") == 1, 1.0).otherwise(0.0).alias("single_visit"),
        F.coalesce(F.log1p(recency / F.greatest(gap, F.lit(1.0))), F.lit(0.0)).alias("overdue"),
        F.col("visits_90").cast("double").alias("visits_90"),
        F.col("visits_365").cast("double").alias("visits_365"),
        _log1p(F.col("revenue")).alias("log_revenue"),
        _log1p(F.col("revenue") / F.col("n")).alias("log_avg_revenue"),
    )


def returned_label(visits_df: DataFrame, cutoff: date, horizon: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """1 for clients with a visit in ``(cutoff, cutoff + horizon]``."""
    cut = F.lit(cutoff)
    window = (F.col("visit_date") > cut) & (F.col("visit_date") <= F.date_add(cut, horizon))
    return visits_df.where(window).select("client_key").distinct().withColumn("label", F.lit(1.0))


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001, tol=1e-6),
    ])


def _probability(scored: DataFrame) -> Column:
    return F.round(vector_to_array("probability")[1], 6)


def churn_risk_model(
    visits_df: DataFrame,
    train_cutoff: date = CHURN_TRAIN_CUTOFF,
    score_cutoff: date = CHURN_SCORE_CUTOFF,
) -> DataFrame:
    """Each client's chance of a visit in the 180 days after ``score_cutoff``.

    Trained on clients seen by ``train_cutoff`` with the label of the 180 days
    after it; scored with features from visits up to ``score_cutoff``.
    """
    train = churn_features(visits_df, train_cutoff).join(
        returned_label(visits_df, train_cutoff), "client_key", "left"
    ).fillna({"label": 0.0})
    model = _pipeline(CHURN_FEATURES).fit(train)
    scored = model.transform(churn_features(visits_df, score_cutoff))
    return scored.select("client_key", _probability(scored).alias("p_return"))


def churn_auc(visits_df: DataFrame, scores: DataFrame, score_cutoff: date = CHURN_SCORE_CUTOFF) -> float:
    """Held-out AUC of ``p_return`` against the actual return after ``score_cutoff``."""
    labelled = scores.join(returned_label(visits_df, score_cutoff), "client_key", "left").fillna({"label": 0.0})
    return auc(labelled, "p_return")


def auc(labelled: DataFrame, score_col: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(labelled.select(F.col(score_col).cast("double"), F.col("label").cast("double")))


def _prior_rates(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Counts of a key's appointments and no-shows on earlier days, per (key, day).

    Rows are first reduced to one per key and day, so the running window covers
    at most one row per day of history for any key, however busy.
    """
    daily = rows.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "No Show").alias("ns"),
        F.count_if(F.col("status").isin("Cancelled", "Late Cancel")).alias("cx"),
    )
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        key, "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_prior"),
        F.coalesce(F.sum("ns").over(before), F.lit(0)).alias(f"{prefix}_prior_ns"),
        F.coalesce(F.sum("cx").over(before), F.lit(0)).alias(f"{prefix}_prior_cancel"),
    )


def no_show_features(appointments: DataFrame) -> DataFrame:
    """Per-appointment features: its own booking details and history from earlier days.

    Only rows with a readable date and status ``Checked Out`` or ``No Show`` are
    returned; history counts use every earlier row whatever its status.
    """
    appts = typed_appointments(appointments).where(F.col("appointment_ts").isNotNull()).withColumn(
        "day", F.to_date("appointment_ts")
    ).withColumn("service", F.trim("service_name"))
    client = _prior_rates(appts, "client_key", "client")
    service = _prior_rates(appts, "service", "service")
    stylist = _prior_rates(appts, "stylist_key", "stylist")
    target = appts.where(F.col("status").isin("Checked Out", "No Show"))
    j = (
        target.join(client, ["client_key", "day"], "left")
        .join(service, ["service", "day"], "left")
        .join(stylist, ["stylist_key", "day"], "left")
    )
    lead = F.datediff("day", F.to_date("booked_ts"))
    smooth = 20.0  # prior strength for rates from few appointments
    base = 0.04  # typical no-show share used as the prior

    def rate(prefix: str) -> Column:
        n = F.coalesce(F.col(f"{prefix}_prior"), F.lit(0))
        ns = F.coalesce(F.col(f"{prefix}_prior_ns"), F.lit(0))
        return (ns + F.lit(base * smooth)) / (n + F.lit(smooth))

    wd = F.weekday("day")
    return j.select(
        "file", "row_idx", "day",
        F.when(F.col("status") == "No Show", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        _log1p(F.coalesce(lead, F.lit(0))).alias("log_lead"),
        F.when(lead == 0, 1.0).otherwise(0.0).alias("same_day"),
        F.hour("appointment_ts").cast("double").alias("hour"),
        F.coalesce("duration_min", F.lit(0)).cast("double").alias("duration"),
        F.when(F.col("requested") == "Yes", 1.0).otherwise(0.0).alias("requested_yes"),
        F.when(F.col("requested").isin("Yes", "No"), 1.0).otherwise(0.0).alias("requested_known"),
        *[F.when(wd == i, 1.0).otherwise(0.0).alias(f"wd_{i}") for i in range(7)],
        _log1p(F.coalesce("client_prior", F.lit(0))).alias("client_prior"),
        F.coalesce("client_prior_ns", F.lit(0)).cast("double").alias("client_prior_ns"),
        rate("client").alias("client_ns_rate"),
        F.coalesce("client_prior_cancel", F.lit(0)).cast("double").alias("client_prior_cancel"),
        rate("service").alias("service_ns_rate"),
        rate("stylist").alias("stylist_ns_rate"),
        F.when(F.col("client_key").isNotNull(), 1.0).otherwise(0.0).alias("known_client"),
    )


def no_show_risk_model(
    appointments: DataFrame, split: date = NO_SHOW_SPLIT, score_end: date = NO_SHOW_SCORE_END
) -> DataFrame:
    """Each appointment's chance of ending as a no-show, for appointments from ``split``
    to ``score_end``; trained on appointments before ``split``."""
    # Fitting reads the features several times.
    checkpoint_root(appointments.sparkSession)
    feats = no_show_features(appointments).checkpoint()
    train = feats.where(F.col("day") < F.lit(split))
    model = _pipeline(NO_SHOW_FEATURES).fit(train)
    score = feats.where((F.col("day") >= F.lit(split)) & (F.col("day") <= F.lit(score_end)))
    scored = model.transform(score)
    return scored.select("file", "row_idx", _probability(scored).alias("p_no_show"))


def no_show_auc(appointments: DataFrame, scores: DataFrame) -> float:
    """Held-out AUC of ``p_no_show`` against the scored rows' outcomes."""
    labels = no_show_features(appointments).select("file", "row_idx", "label")
    return auc(scores.join(labels, ["file", "row_idx"]), "p_no_show")
