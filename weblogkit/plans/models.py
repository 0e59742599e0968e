"""Behavioural models over clients, sessions and hourly traffic.

Feature tables have one row per client, per session or per hour, built with grouped
aggregates; model fitting uses Spark ML (distributed k-means and logistic regression),
and scoring is a DataFrame transform, so nothing is collected but model coefficients,
cluster centres and a handful of summary statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import with_one_row
from ..functions.time import epoch_seconds, utc_hour
from ..operators.sessionize import session_summaries, tag_requests
from .records import normalise_client

# Agent texts that mark automated clients (crawlers, probes, scripts); compared lower-cased.
BOT_AGENT_WORDS = ["bot", "crawl", "spider", "slurp", "curl", "wget", "python-requests", "okhttp", "probe", "scan"]

CLIENT_FEATURES = [
    "log_requests", "log_requests_per_session", "endpoint_diversity", "share_4xx", "share_5xx",
    "log_bytes_per_request", "share_non_get", "active_hours_share", "log_mean_gap_s",
]


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def client_features(requests: DataFrame, keyed_requests: DataFrame, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """One row per client (exact ip) with behaviour features on comparable scales."""
    per_client = requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("endpoint").alias("_endpoints"),
        _share(F.col("status").between(400, 499)).alias("share_4xx"),
        _share(F.col("status").between(500, 599)).alias("share_5xx"),
        F.avg(F.coalesce("bytes", F.lit(0))).alias("_bytes"),
        _share(F.upper("method") != "GET").alias("share_non_get"),
        F.count_distinct(F.hour(utc_hour("timestamp"))).alias("_hours"),
        ((F.max(epoch_seconds("timestamp")) - F.min(epoch_seconds("timestamp")))).alias("_span_s"),
    )
    sessions = session_summaries(keyed_requests, 30, dedupe_keys=dedupe_keys).groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    f = per_client.join(sessions, "ip", "left")
    return f.select(
        "ip", "requests", F.coalesce("sessions", F.lit(1)).alias("sessions"),
        F.log1p("requests").alias("log_requests"),
        F.log1p(F.col("requests") / F.coalesce("sessions", F.lit(1))).alias("log_requests_per_session"),
        (F.col("_endpoints") / F.col("requests")).alias("endpoint_diversity"),
        "share_4xx", "share_5xx",
        F.log1p("_bytes").alias("log_bytes_per_request"),
        "share_non_get",
        (F.col("_hours") / 24.0).alias("active_hours_share"),
        F.log1p(F.coalesce(F.col("_span_s") / F.greatest(F.col("requests") - 1, F.lit(1)), F.lit(0))).alias("log_mean_gap_s"),
    )


def scaled(features: Sequence[str]) -> list:
    return [
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
    ]


#: What tells the kinds of clients apart, each from 0 to about 1: how much a client asks for, how often the
#: same endpoints, in how many hours of the day, and how often in vain.
ROLE_FEATURES = {
    "volume": "log_requests / 10",
    "repetition": "-ln(endpoint_diversity) / 5",
    "hours": "active_hours_share",
    "misses": "share_4xx",
}


def client_clusters(features: DataFrame, k: int = 12, seeds: Sequence[int] = range(1, 6)) -> DataFrame:
    """K-means clusters of clients (the tightest of several starts), each named by what its centre shows.

    A client counts by its requests, so a crawler or a probe, a single client among thousands, gets a
    cluster of its own instead of vanishing among browsers. ``scanner``: a third of the requests or more ask for what
    is missing or forbidden. ``probe``: the same few endpoints over and over. ``crawler``: many endpoints around the
    clock. All others are ``browser``, shared proxies included.
    """
    roles = features.withColumns({name: F.expr(rule) for name, rule in ROLE_FEATURES.items()})
    placed = VectorAssembler(inputCols=list(ROLE_FEATURES), outputCol="_x").transform(roles)
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=k, weightCol="requests", maxIter=50)
    fitted = min((kmeans.copy({kmeans.seed: seed}).fit(placed) for seed in seeds), key=lambda model: model.summary.trainingCost)
    label = F.lit("browser")
    for cluster, (volume, repetition, hours, misses) in enumerate(fitted.clusterCenters()):
        name = "scanner" if misses >= 1 / 3 else "probe" if repetition >= 0.6 else "crawler" if hours >= 0.95 and volume >= 0.7 else None
        if name:
            label = F.when(F.col("cluster") == cluster, F.lit(name)).otherwise(label)
    clustered = fitted.transform(placed).drop("_x", *ROLE_FEATURES)
    return clustered.withColumn("cluster_label", label).withColumn("cluster", F.col("cluster").cast("int"))


def agent_features(records: DataFrame) -> DataFrame:
    """Per normalised client from the edge feed: share of records with no agent or a bot-like agent."""
    agent = F.lower(F.coalesce("user_agent", F.lit("")))
    botlike = F.lit(False)
    for w in BOT_AGENT_WORDS:
        botlike = botlike | agent.contains(w)
    return records.groupBy(normalise_client("ip").alias("client")).agg(
        _share(F.col("user_agent").isNull()).alias("share_no_agent"),
        _share(botlike).alias("share_bot_agent"),
    )


CLASSIFIER_FEATURES = CLIENT_FEATURES + ["share_no_agent", "share_bot_agent", "seen_in_feed"]


def _holdout(ip: Column, share: float) -> Column:
    return F.pmod(F.xxhash64(ip, F.lit("holdout")), F.lit(1000)) < F.lit(int(share * 1000))


def logistic_probability(model, features: Sequence[str]) -> Column:
    """The fitted pipeline's probability as a plain expression, so that no model object is shipped to tasks."""
    scaler, regression = model.stages[-2:]
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, std in zip(features, regression.coefficients, scaler.mean, scaler.std):
        if std > 0:  # a constant feature is scaled to zero
            margin = margin + F.lit(float(weight)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    return 1 / (1 + F.exp(-margin))


def bot_client_classifier(
    features: DataFrame, records: DataFrame, labels: DataFrame, holdout_share: float = 0.2
) -> DataFrame:
    """Score every client's probability of being a bot with logistic regression.

    Clients are keyed by normalised address across the log and the feed. Labelled clients
    are split by a hash of the address into training and held-out rows; the held-out
    rows (``held_out``) let a caller measure accuracy on clients the model never saw.
    Output: ``ip, bot_probability, is_bot_predicted, is_bot_label, held_out``.
    """
    logs = features.withColumn("client", normalise_client("ip"))
    feed = agent_features(records)
    lab = labels.select(normalise_client("ip").alias("client"), F.col("is_bot").alias("is_bot_label")).dropDuplicates(["client"])
    data = (
        logs.join(feed, "client", "left")
        .join(lab, "client", "left")
        .select(
            "ip", "client", *CLIENT_FEATURES,
            F.coalesce("share_no_agent", F.lit(0.0)).alias("share_no_agent"),
            F.coalesce("share_bot_agent", F.lit(0.0)).alias("share_bot_agent"),
            F.col("share_no_agent").isNotNull().cast("double").alias("seen_in_feed"),
            "is_bot_label",
            _holdout(F.col("client"), holdout_share).alias("held_out"),
        )
    )
    train = data.where(F.col("is_bot_label").isNotNull() & ~F.col("held_out")).withColumn(
        "_y", F.col("is_bot_label").cast("double")
    )
    model = Pipeline(stages=[
        *scaled(CLASSIFIER_FEATURES),
        LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.01, maxIter=100),
    ]).fit(train)
    p = logistic_probability(model, CLASSIFIER_FEATURES)
    return data.select(
        "ip", p.alias("bot_probability"), (p >= 0.5).alias("is_bot_predicted"), "is_bot_label",
        (F.col("held_out") & F.col("is_bot_label").isNotNull()).alias("held_out"),
    )


SESSION_FEATURES = ["log_events", "log_duration_s", "log_pace", "endpoint_share", "error_share"]


def session_features(keyed_requests: DataFrame, timeout_minutes: int = 30, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Per session: size, duration, pace (requests per minute), endpoint variety and error share."""
    tags = tag_requests(keyed_requests, timeout_minutes, dedupe_keys=dedupe_keys)
    per = tags.groupBy("ip", "session_id").agg(
        F.count(F.lit(1)).alias("events_count"),
        F.count_distinct("endpoint").alias("_endpoints"),
        _share(F.col("status") >= 400).alias("error_share"),
        ((F.max(F.unix_micros("timestamp")) - F.min(F.unix_micros("timestamp"))) / 1e6).alias("duration_s"),
    )
    dur = F.coalesce("duration_s", F.lit(0.0))
    return per.select(
        "ip", "session_id", "events_count", dur.alias("duration_s"),
        F.log1p("events_count").alias("log_events"),
        F.log1p(dur).alias("log_duration_s"),
        F.log1p(F.col("events_count") / (dur / 60.0 + 1.0)).alias("log_pace"),
        (F.col("_endpoints") / F.col("events_count")).alias("endpoint_share"),
        "error_share",
    )


def session_anomaly_scores(features: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each session feature (median and MAD over all sessions); the score is
    their root mean square, and sessions above ``threshold`` are flagged.

    The medians and deviations are one-row approximate-percentile aggregates, broadcast
    to the scoring step.
    """
    med = features.agg(*[F.percentile_approx(c, 0.5, 10000).alias("m_" + c) for c in SESSION_FEATURES])
    dev_in = with_one_row(features, med)
    spread = dev_in.agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col("m_" + c)), 0.5, 10000).alias("d_" + c) for c in SESSION_FEATURES],
        *[F.avg(F.abs(F.col(c) - F.col("m_" + c))).alias("a_" + c) for c in SESSION_FEATURES],
    )
    scored = with_one_row(dev_in, spread)
    zs = []
    for c in SESSION_FEATURES:
        scale = F.when(F.col("d_" + c) > 0, F.col("d_" + c) / 0.6745).when(
            F.col("a_" + c) > 0, F.col("a_" + c) * 1.2533).otherwise(F.lit(1.0))
        zs.append(((F.col(c) - F.col("m_" + c)) / scale).alias("z_" + c))
    scored = scored.select("ip", "session_id", "events_count", "duration_s", *SESSION_FEATURES, *zs)
    score = F.sqrt(sum(F.col("z_" + c) * F.col("z_" + c) for c in SESSION_FEATURES) / len(SESSION_FEATURES))
    return scored.withColumn("anomaly_score", score).withColumn("is_anomaly", F.col("anomaly_score") > threshold)


HOURS_PER_WEEK = 168


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour over the whole observed span, hours without requests included."""
    counts = requests.where(F.col("timestamp").isNotNull()).groupBy(
        (epoch_seconds("timestamp") / 3600).cast("long").alias("h")
    ).agg(F.count(F.lit(1)).alias("requests"))
    span = counts.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    return hours.join(counts, "h", "left").select("h", F.coalesce("requests", F.lit(0)).alias("requests"))


def hourly_traffic_forecast(counts: DataFrame, horizon_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Forecast requests per hour for the ``horizon_hours`` after the last observed hour.

    Hour-of-day profile shrunk towards the overall mean (empirical Bayes): each UTC hour's
    mean keeps the share ``w`` of its difference from the overall mean that the spread
    between hours explains beyond sampling noise, ``w = max(0, 1 - noise / spread)``.
    With no real daily pattern the forecast is the mean; with a strong one it is the
    profile. The band is the forecast +/- 1.96 standard deviations of that hour, floored at
    0. Output: ``hour, forecast_requests, lower, upper``.
    """
    slot = F.pmod(F.col("h"), F.lit(24))
    per_slot = counts.withColumn("slot", slot).groupBy("slot").agg(
        F.avg("requests").alias("mean"),
        F.coalesce(F.var_samp("requests"), F.lit(0.0)).alias("var"),
        F.count(F.lit(1)).alias("n"),
    )
    overall = per_slot.agg(
        F.avg("mean").alias("m"),
        F.coalesce(F.var_samp("mean"), F.lit(0.0)).alias("spread"),
        F.avg(F.col("var") / F.col("n")).alias("noise"),
    ).withColumn(
        "w", F.when(F.col("spread") > 0, F.greatest(F.lit(0.0), 1 - F.col("noise") / F.col("spread"))).otherwise(F.lit(0.0))
    )
    profile = with_one_row(per_slot, overall).select(
        "slot", (F.col("m") + F.col("w") * (F.col("mean") - F.col("m"))).alias("f"), F.sqrt("var").alias("sd")
    )
    last = counts.agg(F.max("h").alias("last"))
    future = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon_hours)).alias("h"))
    out = future.withColumn("slot", slot).join(F.broadcast(profile), "slot", "left")
    return out.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
        F.col("f").alias("forecast_requests"),
        F.greatest(F.col("f") - 1.96 * F.col("sd"), F.lit(0.0)).alias("lower"),
        (F.col("f") + 1.96 * F.col("sd")).alias("upper"),
    )


def mean_absolute_error(forecast: DataFrame, actual: DataFrame) -> float:
    """Mean absolute error of a forecast against actual ``h, requests`` rows (for backtests)."""
    joined = forecast.withColumn("h", (F.unix_seconds("hour") / 3600).cast("long")).join(actual, "h")
    value = joined.agg(F.avg(F.abs(F.col("forecast_requests") - F.col("requests")))).collect()[0][0]
    return math.nan if value is None else float(value)
