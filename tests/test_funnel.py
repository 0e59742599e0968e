"""The session funnel against a brute-force version on small, hand-built requests."""

import datetime
import random

import pytest

from weblogkit.plans.sessions import session_funnel

STEPS = ("/products", "/cart", "/checkout")
SCHEMA = "file_path string, line_no bigint, ip string, timestamp timestamp, method string, endpoint string, status int"


def brute_force(requests, steps, timeout_minutes):
    """Textbook sessions per client, then an in-order scan of each session's requests."""
    distinct = {(r[0], r[1]): r for r in requests}.values()
    by_client = {}
    for r in distinct:
        by_client.setdefault(r[2], []).append(r)
    per_step = [0] * len(steps)
    total = 0
    limit = timeout_minutes * 60

    def under(endpoint, path):
        return endpoint == path or endpoint.startswith(path.rstrip("/") + "/") or endpoint.startswith(path + "?")

    for reqs in by_client.values():
        untimed = [r for r in reqs if r[3] is None]
        timed = sorted((r for r in reqs if r[3] is not None), key=lambda r: r[3])
        sessions = [[]] if untimed else []
        prev = None
        for r in timed:
            if prev is None or (int(r[3].timestamp()) - int(prev.timestamp())) > limit:
                sessions.append([])
            sessions[-1].append(r)
            prev = r[3]
        total += len(sessions)
        for s in sessions:
            # Greedy: for each step in turn, the earliest qualifying time at or after the last.
            reached = 0
            t = None
            for k, path in enumerate(steps):
                times = [r[3] for r in s if r[3] is not None and under(r[5], path) and (t is None or r[3] >= t)]
                if not times:
                    break
                t = min(times)
                reached = k + 1
            for k in range(reached):
                per_step[k] += 1
    return total, per_step


def _check(spark, requests, steps=STEPS, timeout=30):
    df = spark.createDataFrame(requests, SCHEMA)
    got = {r.step: r for r in session_funnel(df, steps, timeout, dedupe_keys=["file_path", "line_no"]).collect()}
    total, per_step = brute_force(requests, steps, timeout)
    assert sorted(got) == list(range(1, len(steps) + 1))
    for k, path in enumerate(steps, 1):
        r = got[k]
        assert r.step_path == path
        assert r.sessions == per_step[k - 1]
        assert r.share_of_sessions == pytest.approx(per_step[k - 1] / total if total else None)
        prev = total if k == 1 else per_step[k - 2]
        expected = per_step[k - 1] / prev if prev else None
        assert r.step_conversion == pytest.approx(expected) if expected is not None else r.step_conversion is None


T0 = datetime.datetime(2024, 3, 5, 10, 0, 0)


def _at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def test_hand_built_sessions(spark):
    rows = [
        # full path in order, with noise in between
        ("a", 1, "c1", _at(0), "GET", "/products/1", 200),
        ("a", 2, "c1", _at(10), "GET", "/images/x.jpg", 200),
        ("a", 3, "c1", _at(20), "GET", "/cart?add=1", 200),
        ("a", 4, "c1", _at(30), "POST", "/checkout", 200),
        # cart before any product page: reaches step 1 only
        ("a", 5, "c2", _at(0), "GET", "/cart", 200),
        ("a", 6, "c2", _at(5), "GET", "/products", 200),
        # the pause splits the path: the second session starts at the cart
        ("a", 7, "c3", _at(0), "GET", "/products/2", 200),
        ("a", 8, "c3", _at(1801), "GET", "/cart", 200),
        ("a", 9, "c3", _at(1810), "GET", "/checkout", 200),
        # steps in the same second count as in order
        ("a", 10, "c4", _at(0), "GET", "/products/3", 200),
        ("a", 11, "c4", _at(0), "GET", "/cart", 200),
        # NULL times form their own session and reach nothing
        ("a", 12, "c5", None, "GET", "/products/1", 200),
        ("a", 13, "c5", _at(0), "GET", "/checkout", 200),
        # a line loaded twice counts once; look-alike paths do not match
        ("a", 14, "c6", _at(0), "GET", "/productsale", 200),
        ("a", 14, "c6", _at(0), "GET", "/productsale", 200),
        ("a", 15, "c6", _at(3), "GET", "/products", 200),
        ("a", 16, "c6", _at(4), "GET", "/carts", 200),
    ]
    _check(spark, rows)
    total, per_step = brute_force(rows, STEPS, 30)
    assert (total, per_step) == (8, [5, 2, 1])


def test_random_requests(spark):
    rng = random.Random(5)
    paths = ["/products/1", "/products", "/cart", "/cart?x", "/checkout", "/", "/blog", "/checkout/done"]
    rows = []
    for i in range(600):
        client = f"10.0.0.{rng.randrange(12)}"
        t = None if rng.random() < 0.03 else _at(rng.randrange(0, 4 * 3600))
        rows.append(("f", i, client, t, "GET", rng.choice(paths), 200))
    rows += rows[:40]  # repeated loads
    _check(spark, rows)
    _check(spark, rows, steps=("/", "/cart"), timeout=5)


def test_empty_steps_refused(spark):
    df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        session_funnel(df, ())
