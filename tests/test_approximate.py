"""Jobs whose answers are approximate or random by design, checked against exact figures."""

import math
import os

from pyspark.sql import functions as F

from weblogkit import catalog


def test_distinct_clients_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.day: r.clients_approx for r in catalog.approx_distinct_clients_daily(spark, d).collect()}
    exact = {r.day: r.n for r in catalog.parse_access_log(spark, d).where("timestamp is not null")
             .selectExpr("to_date(timestamp) as day", "ip").groupBy("day")
             .agg(F.count_distinct("ip").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.08 * n


def test_duration_quantiles_rank_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    durations = {}
    for r in catalog.session_bounds(spark, d).where("session_start is not null").collect():
        durations.setdefault(r.session_start.date(), []).append((r.session_end - r.session_start).total_seconds())
    got = {r.day: r for r in catalog.approx_session_duration_quantiles(spark, d).collect()}
    assert got.keys() == durations.keys()
    for day, values in durations.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[day].p50_s), (0.9, got[day].p90_s), (0.99, got[day].p99_s)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    n = catalog.session_keys(spark, d).count()
    a = catalog.sample_sessions(spark, d)
    keys_a = sorted((r.ip, r.session_id) for r in a.select("ip", "session_id").collect())
    keys_b = sorted((r.ip, r.session_id) for r in catalog.sample_sessions(spark, d).select("ip", "session_id").collect())
    assert keys_a == keys_b
    assert abs(len(keys_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_heavy_endpoints_respect_shares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    req = catalog.parse_access_log(spark, d)
    total = req.count()
    exact = {r.endpoint: r["count"] for r in req.groupBy("endpoint").count().collect()}
    got = {r.endpoint: r.requests_approx for r in catalog.approx_top_endpoints(spark, d).collect()}
    for ep, c in exact.items():
        if c >= 0.01 * total:
            assert ep in got
        if c < 0.005 * total:
            assert ep not in got
    for ep, c in got.items():
        assert abs(c - exact[ep]) <= 0.001 * total
