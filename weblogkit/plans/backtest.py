"""Testing the bot classifier as it would have worked at earlier dates.

At each cutoff a model learns from the labels and the traffic known by then. It is judged on clients
that had no label yet but got one within the following days.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialized
from .models import CLIENT_FEATURES, client_features, logistic_probability, scaled

CUTOFFS = tuple(datetime.datetime(2024, 3, day, tzinfo=datetime.timezone.utc) for day in (8, 15, 22))
LABELLED_WITHIN = datetime.timedelta(days=7)


def labels_at(history: DataFrame, when: datetime.datetime) -> DataFrame:
    """``ip, is_bot`` of the clients labelled at an instant; withdrawn labels are left out."""
    known = history.where(F.col("labeled_at") <= F.lit(when))
    latest = known.groupBy("ip").agg(F.max(F.struct("labeled_at", "is_bot")).alias("last"))
    return latest.select("ip", "last.is_bot").where("is_bot IS NOT NULL")


def _tested(requests: DataFrame, history: DataFrame, cutoff: datetime.datetime) -> tuple:
    seen = requests.where(F.col("timestamp") < F.lit(cutoff))
    now = labels_at(history, cutoff).withColumnRenamed("is_bot", "now")
    later = labels_at(history, cutoff + LABELLED_WITHIN).withColumnRenamed("is_bot", "later")
    clients = materialized(client_features(seen, seen).join(now, "ip", "left").join(later, "ip", "left"))
    train, test = clients.where("now IS NOT NULL"), clients.where("now IS NULL AND later IS NOT NULL")
    new = F.when(F.col("now").isNull(), F.col("later"))
    n_train, train_bots, n_test, test_bots = clients.agg(F.count("now"), F.count_if("now"), F.count(new), F.count_if(new)).first()
    auc = None
    if 0 < train_bots < n_train and 0 < test_bots < n_test:
        regression = LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100)
        model = Pipeline(stages=[*scaled(CLIENT_FEATURES), regression]).fit(train.withColumn("label", F.col("now").cast("double")))
        scored = test.select(logistic_probability(model, CLIENT_FEATURES).alias("score"), F.col("later").cast("double").alias("label"))
        # Without bins every score is a threshold of its own: the exact share of pairs in order, ties counting half.
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scored)
    return cutoff, n_train, train_bots, n_test, test_bots, auc


def bot_classifier_backtest(requests: DataFrame, history: DataFrame, cutoffs: Sequence[datetime.datetime] = CUTOFFS) -> DataFrame:
    """Per cutoff: ``train_clients, train_bots, test_clients, test_bots`` and ``auc``, the chance that a test bot scores
    above a test human (NULL unless both kinds are in training and test)."""
    timed = materialized(requests.where("timestamp IS NOT NULL"))
    return requests.sparkSession.createDataFrame(
        [_tested(timed, history, cutoff) for cutoff in cutoffs],
        "cutoff timestamp, train_clients bigint, train_bots bigint, test_clients bigint, test_bots bigint, auc double",
    )
