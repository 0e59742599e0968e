"""Recommendations and the classifier backtest on made-up clients."""

import datetime
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from weblogkit.plans.backtest import bot_classifier_backtest, labels_at
from weblogkit.plans.recommend import _best, hit_rates, product_views, recommend

REQUESTS = "ip string, timestamp timestamp, method string, endpoint string, protocol string, status int, bytes bigint"


@pytest.fixture(scope="module")
def views(spark):
    """Two groups of clients, each with products of its own, and one client that has seen all but three."""
    pick = random.Random(2)
    data = []
    for i in range(300):
        own = [str(100 * (i % 2) + p) for p in range(40)]
        data += [(f"c{i}", p, pick.randint(1, 3)) for p in pick.sample(own, pick.randint(2, 12))]
    products = sorted({p for _, p, _ in data})
    data += [("all", p, 1) for p in products[3:]]
    return spark.createDataFrame(data, "ip string, product string, views bigint").persist()


def test_recommendations_follow_taste_and_leave_out_what_was_seen(views):
    seen, got = {}, {}
    for r in views.collect():
        seen.setdefault(r.ip, set()).add(r["product"])
    for r in recommend(views).orderBy("ip", "rank").collect():
        got.setdefault(r.ip, []).append((r["rank"], r["product"], r.score))
    products = set().union(*seen.values())
    assert set(got) == set(seen)
    for ip, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, min(10, len(products - seen[ip])) + 1))
        assert len({p for _, p, _ in found} - seen[ip]) == len(found)
        assert all(a >= b for (_, _, a), (_, _, b) in zip(found, found[1:]))
    right = [(int(p) >= 100) == (int(ip[1:]) % 2 == 1) for ip, found in got.items() if ip != "all" for _, p, _ in found]
    assert sum(right) > 0.9 * len(right)
    rates = hit_rates(views).first()
    assert rates.clients == 301 and rates.hit_rate > rates.popular_hit_rate


def test_views_leave_out_bots_and_other_pages(spark):
    t = datetime.datetime(2024, 3, 5)
    data = [("a", "/products/7?x=/1", 200), ("a", "/products/7", 304), ("a", "/products/7", 404), ("a", "/products/7a", 200),
            ("a", "/products/", 200), ("bot", "/products/7", 200), ("b", "/x/products/7", 200)]
    requests = spark.createDataFrame([(ip, t, "GET", e, "HTTP/1.1", s, 1) for ip, e, s in data], REQUESTS)
    labels = spark.createDataFrame([("bot", True), ("a", False)], "ip string, is_bot boolean")
    found = product_views(requests, labels)
    assert [tuple(r) for r in found.collect()] == [("a", "7", 2)]
    assert recommend(found).count() == 0 and recommend(found.where("false")).count() == 0


def at(day):
    return datetime.datetime(2024, 3, day, tzinfo=datetime.timezone.utc)


def test_labels_as_they_stood(spark):
    history = [("a", at(1), True), ("a", at(5), False), ("a", at(9), None), ("b", at(5), None), ("b", at(6), True)]
    history = spark.createDataFrame(history, "ip string, labeled_at timestamp, is_bot boolean")
    found = {day: sorted(tuple(r) for r in labels_at(history, at(day)).collect()) for day in (1, 5, 8, 9)}
    assert found == {1: [("a", True)], 5: [("a", False)], 8: [("a", False), ("b", True)], 9: [("b", True)]}


def test_backtest_sees_nothing_of_the_future(spark):
    """Bots ask for missing pages until the 8th and behave afterwards; later labels and requests must not count."""
    requests, history = [], []
    for i in range(60):
        bot = i % 3 == 0
        requests += [(f"c{i}", at(7) + datetime.timedelta(minutes=i + k), "GET", f"/{k}", "HTTP/1.1", 404 if bot else 200, 5) for k in range(5)]
        requests += [(f"c{i}", at(9) + datetime.timedelta(seconds=k), "GET", f"/{k}", "HTTP/1.1", 200 if bot else 404, 5) for k in range(40)]
        history.append((f"c{i}", at(2) if i < 40 else at(10), bot))
    requests.append(("late", at(9), "GET", "/", "HTTP/1.1", 200, 5))
    history.append(("late", at(3), True))
    history = spark.createDataFrame(history, "ip string, labeled_at timestamp, is_bot boolean")
    got = bot_classifier_backtest(spark.createDataFrame(requests, REQUESTS), history, [at(6), at(8), at(20)]).collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0, 0, 0, None), (40, 14, 20, 6, 1.0), (61, 21, 0, 0, None)]


def _peak_mb(products, clients, views):
    """The most memory that scoring so many made-up clients holds at once."""
    pick, names = np.random.default_rng(3), np.array([f"p{i}" for i in range(products)], object)
    seen = pa.ListArray.from_arrays(
        pa.array(np.arange(clients + 1) * views, pa.int32()), pa.array(names).take(pa.array(np.tile(np.arange(views), clients)))
    )
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(pick.random(clients * 4, np.float32)), 4).cast(pa.list_(pa.float32()))
    batch = pa.RecordBatch.from_arrays([pa.array([f"c{i}" for i in range(clients)]), seen, vectors], ["ip", "seen", "vector"])
    score = _best(names, pick.random((products, 4)), 10)
    tracemalloc.start()
    found = sum(b.num_rows for b in score([batch]))
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    assert found == 10 * clients
    return peak


def test_scoring_holds_few_scores_at_once():
    assert _peak_mb(products=2000, clients=2000, views=5) < 30


def test_long_histories_take_no_text_in_python():
    assert _peak_mb(products=2000, clients=2000, views=900) < 60
