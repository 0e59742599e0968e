"""Bans, campaign credit, latency and session renumbering on small hand-worked inputs."""

import datetime
import os
import random

from weblogkit import catalog
from weblogkit.operators.sessionize import session_summaries
from weblogkit.plans.bans import BanRule, client_bans
from weblogkit.plans.campaigns import campaign_attribution
from weblogkit.plans.latency import client_latency, endpoint_latency
from weblogkit.plans.renumbering import session_id_map
from weblogkit.schemas import RECORDS

T0 = datetime.datetime(2024, 3, 5, 23, 50, tzinfo=datetime.timezone.utc)
COLUMNS = "ip string, timestamp timestamp, method string, endpoint string, protocol string, status int, bytes bigint"


def at(seconds):
    return None if seconds is None else T0 + datetime.timedelta(seconds=seconds)


def requests(spark, data):
    """A request table from (ip, seconds after T0, endpoint, status)."""
    return spark.createDataFrame([(ip, at(s), "GET", e, "HTTP/1.1", st, 1) for ip, s, e, st in data], COLUMNS)


def bans(spark, data, rule=BanRule()):
    found = client_bans(requests(spark, [(ip, s, "/", st) for ip, s, st in data]), rule)
    return sorted((r.ip, int((r.banned_at.astimezone(datetime.timezone.utc) - T0).total_seconds()), r.failures, r.blocked) for r in found.collect())


def test_bans_by_hand(spark):
    data = [("a", s, 404) for s in (0, 100, 200, 300)]
    assert bans(spark, data) == []
    # The fifth failure starts the ban; it does not block itself, and the ban's last second still counts.
    data += [("a", 400, 401), ("a", 401, 404), ("a", 1000, 200), ("a", 1001, 200)]
    assert bans(spark, data) == [("a", 400, 5, 2)]
    # Blocked and spent failures count no more, so the next ban needs five new ones, three of them in one second.
    data += [("a", 900, 403)] * 9 + [("a", 1100, 404)] * 2 + [("a", 1699, 404)] * 3 + [("a", None, 404)] * 9
    assert bans(spark, data) == [("a", 400, 5, 11), ("a", 1699, 5, 0)]
    # A failure exactly 600 s old has left the window.
    assert bans(spark, [("b", 0, 404), *[("b", 600, 404)] * 4]) == []
    assert bans(spark, [("b", 1, 404), *[("b", 600, 404)] * 4]) == [("b", 600, 5, 0)]
    assert bans(spark, []) == []


def test_bans_match_a_second_by_second_replay(spark):
    pick = random.Random(8)
    data = [(ip, pick.randrange(9000), pick.choice([200, 200, 404, 403])) for ip in "abc" for _ in range(600)]
    rule = BanRule(failures=4, window_s=60, ban_s=150)
    want = []
    for ip in "abc":
        until, spent = -1, set()
        for t in range(9001):
            fresh = [i for i, (who, s, st) in enumerate(data) if who == ip and st > 400 and t - 60 < s <= t and i not in spent]
            if t > until and len(fresh) >= 4:
                until = t + 150
                spent |= {i for i, (who, s, _) in enumerate(data) if who == ip and s <= until}
                want.append((ip, t, len(fresh), sum(who == ip and t < s <= until for who, s, _ in data)))
    assert bans(spark, data, rule) == sorted(want) and len(want) > 20


def test_campaigns_by_hand(spark):
    day = 86_400
    data = [
        ("a", 0, "/?utm_source=news&utm_source=other", 200), ("a", 0, "/p?x=1&utm_source=mail", 404),
        ("a", 0, "/checkout", 200),  # both touches are as late as can be: mail sorts first
        ("a", 7 * day, "/checkout?step=2", 302), ("a", 7 * day + 1, "/checkout", 200),  # still seven days, and one second more
        ("b", 50, "/checkout", 200), ("b", 60, "/?utm_source=", 200), ("b", 61, "/?UTM_SOURCE=x&autm_source=y", 200),
        ("b", 90, "/checkout/", 200), ("b", 91, "/checkout", 500), ("b", None, "/?utm_source=late", 200),
        ("c", 5, "/?a?utm_source=no&utm_source=&utm_source=news", 200), ("c", 900, "/checkout", 200), ("c", 900, "/checkout", 200),
        ("c", 901, "/x?utm_source=mail", 200),
    ]
    found = campaign_attribution(requests(spark, data))
    assert sorted(map(tuple, found.collect()), key=str) == [("mail", 2, 2), ("news", 2, 2), (None, 0, 2)]


def test_latency_by_hand(spark):
    # (seq, ip, endpoint, total_ms, upstream_ms); the last two are one record delivered twice.
    told = [(i, "A ", "/p?i=%d" % i, i * 10, i) for i in range(1, 21)] + [(30, "b", "/q", None, 7), (31, "b", "/r", 5, None), (32, "b", "/r", 5, None)]
    records = spark.createDataFrame([(i, T0, ip, T0, "GET", e, "HTTP/1.1", 200, 1, None) for i, ip, e, _, _ in told], RECORDS)
    timings = spark.createDataFrame([(i, t, u) for i, _, _, t, u in told if i != 1], "seq bigint, total_ms bigint, upstream_ms bigint")
    assert sorted(map(tuple, endpoint_latency(records, timings).collect())) == [
        ("/p", 20, 19, 110, 200, 200, 0.209), ("/q", 1, 0, None, None, None, 0.007), ("/r", 1, 1, 5, 5, 5, 0.0),
    ]
    assert sorted(map(tuple, client_latency(records, timings).collect())) == [("a", 19, 200, 20, 180), ("b", 1, 5, 0, 5)]


def test_sessions_are_followed_through_late_logs(spark):
    early = [("a", None), ("a", 0), ("a", 4000), ("a", 9000), ("b", 10)]
    late = [("a", None), ("a", -9000), ("a", 1500), ("a", 3000), ("a", 9100), ("c", 1)]
    run = [session_summaries(requests(spark, [(ip, s, "/", 200) for ip, s in data])) for data in (early, early + late)]
    assert sorted(map(tuple, session_id_map(*run).collect())) == [
        ("a", 1, 2, "grown"), ("a", 2, 4, "merged"), ("a", 3, 4, "merged"), ("a", 4, 5, "grown"), ("b", 1, 1, "same"),
    ]


def test_every_checkout_and_record_is_counted(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    checkouts = catalog._requests(spark, d).where("timestamp IS NOT NULL AND status < 400 AND endpoint RLIKE '^/checkout([?]|$)'").count()
    assert catalog.campaign_attribution(spark, d).agg({"checkouts": "sum"}).first()[0] == checkouts
    assert catalog.endpoint_latency(spark, d).agg({"requests": "sum"}).first()[0] == catalog.dedup_request_records(spark, d).count()
    changes = catalog.session_id_map(spark, os.path.join(data_root, "sf0.01")).groupBy("change").count()
    assert {r["change"] for r in changes.collect()} >= {"same", "grown"}
