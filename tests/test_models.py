import datetime as dt
import os

from pyspark.sql import functions as F

from weblogkit import catalog
from weblogkit.plans.models import (
    client_clusters,
    SESSION_FEATURES,
    hourly_counts,
    hourly_traffic_forecast,
    mean_absolute_error,
    session_anomaly_scores,
)


def test_classifier_beats_majority_on_held_out_clients(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    scored = catalog.bot_client_classifier(spark, d)
    held = scored.where("held_out").agg(
        F.avg((F.col("is_bot_predicted") == F.col("is_bot_label")).cast("double")).alias("acc"),
        F.avg(F.col("is_bot_label").cast("double")).alias("bots"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert held.n >= 20
    assert held.acc >= max(held.bots, 1 - held.bots)
    assert scored.count() == catalog.parse_access_log(spark, d).select("ip").distinct().count()


def test_clusters_cover_every_client_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    c = catalog.client_clusters(spark, d)
    assert c.count() == c.select("ip").distinct().count() == catalog.parse_access_log(spark, d).select("ip").distinct().count()
    assert {r.cluster_label for r in c.select("cluster_label").distinct().collect()} <= {"browser", "crawler", "probe", "scanner"}


def test_clusters_tell_probe_crawler_and_scanner_from_browsers(spark):
    # Made-up clients: 300 browsers, five scanners, one crawler and one probe.
    kinds = [("browser", 20 + i % 60, 0.8, 0.03, 0.1 + i % 5 / 10) for i in range(300)] + [("scanner", 80, 0.9, 0.9, 0.1)] * 5
    kinds += [("crawler", 9000, 0.3, 0.04, 1.0), ("probe", 2000, 0.0005, 0.0, 1.0)]
    names = "ip string, requests bigint, endpoint_diversity double, share_4xx double, active_hours_share double"
    clients = spark.createDataFrame([(f"{kind}-{i}", *rest) for i, (kind, *rest) in enumerate(kinds)], names)
    found = client_clusters(clients.withColumn("log_requests", F.log1p("requests"))).collect()
    assert len(found) == len(kinds) and all(r.cluster_label == r.ip.split("-")[0] for r in found)


def test_anomaly_score_singles_out_an_extreme_session(spark):
    # made-up sessions: 200 ordinary ones and one with a burst of errors at high pace
    rows = [(f"10.0.0.{i % 50}", i, 5.0 + i % 3, 120.0 + i % 7, 0.0) for i in range(200)]
    rows.append(("10.9.9.9", 1, 500.0, 30.0, 1.0))
    df = spark.createDataFrame(rows, "ip string, session_id long, events double, duration double, errors double")
    feats = df.select(
        "ip", "session_id", F.col("events").cast("long").alias("events_count"), F.col("duration").alias("duration_s"),
        F.log1p("events").alias("log_events"), F.log1p("duration").alias("log_duration_s"),
        F.log1p(F.col("events") / (F.col("duration") / 60 + 1)).alias("log_pace"),
        F.lit(0.5).alias("endpoint_share"), F.col("errors").alias("error_share"),
    )
    scored = session_anomaly_scores(feats)
    top = scored.orderBy(F.desc("anomaly_score")).first()
    assert top.ip == "10.9.9.9" and top.is_anomaly
    assert scored.where("is_anomaly").count() <= 5
    assert set(SESSION_FEATURES) <= set(scored.columns)


def test_forecast_follows_a_real_daily_pattern(spark):
    # made-up hourly counts with a strong daily cycle over four weeks
    base = int(dt.datetime(2024, 3, 1).timestamp() // 3600)
    rows = [(base + i, 100 + (80 if 8 <= (base + i) % 24 < 20 else 0) + (i * 7) % 5) for i in range(24 * 28)]
    counts = spark.createDataFrame(rows, "h long, requests long")
    fc = hourly_traffic_forecast(counts)
    assert fc.count() == 168
    got = {r.hour.hour: r.forecast_requests for r in fc.collect()}
    assert got[12] > 170 and got[2] < 110


def test_forecast_no_worse_than_flat_mean_in_backtest(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    counts = hourly_counts(catalog.parse_access_log(spark, d))
    last = counts.agg(F.max("h")).collect()[0][0]
    train, test = counts.where(F.col("h") <= last - 168), counts.where(F.col("h") > last - 168)
    mean = train.agg(F.avg("requests")).collect()[0][0]
    flat = test.agg(F.avg(F.abs(F.col("requests") - mean))).collect()[0][0]
    assert mean_absolute_error(hourly_traffic_forecast(train), test) <= 1.05 * flat


def test_classifier_expression_equals_the_fitted_model(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from weblogkit.plans import models

    names = models.CLASSIFIER_FEATURES
    data = spark.range(60).select(
        *(F.when(F.lit(i) == 0, F.lit(2.0)).otherwise(F.rand(i) * (i + 1)).alias(c) for i, c in enumerate(names)),
        (F.col("id") % 3 == 0).cast("double").alias("_y"),
    ).persist()
    stages = [*models.scaled(names), LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.01)]
    model = Pipeline(stages=stages).fit(data)
    both = model.transform(data).select(vector_to_array("probability")[1].alias("a"), models.logistic_probability(model, names).alias("b"))
    assert all(abs(r.a - r.b) < 1e-9 for r in both.collect())
