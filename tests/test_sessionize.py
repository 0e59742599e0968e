import collections
import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import exchange_inputs, rows as row_counter
from weblogkit import tables
from weblogkit.operators.parse import parse_lines
from weblogkit.operators.sessionize import event_positions, session_count, session_summaries, sessionize, tag_requests
from weblogkit.plans.sessions import endpoint_paths

EPOCH = dt.datetime(2024, 3, 1)
SCHEMA = "ip string, timestamp timestamp, method string, endpoint string, status int"


def requests_df(spark, rows):
    """rows: (ip, seconds after 2024-03-01 or None, endpoint)."""
    data = [(ip, None if s is None else EPOCH + dt.timedelta(seconds=s), "GET", ep, 200) for ip, s, ep in rows]
    return spark.createDataFrame(data, SCHEMA)


def brute_force(rows, timeout_minutes):
    """Sessions by the rule, one client at a time: {(ip, session_id): (start, end, count)}."""
    out = {}
    for ip in {r[0] for r in rows}:
        times = sorted((r[1] for r in rows if r[0] == ip), key=lambda s: (s is not None, s or 0))
        opens = []
        for i, t in enumerate(times):
            prev = times[i - 1] if i else None
            opens.append(1 if prev is None or t is None or int(t) - int(prev) > timeout_minutes * 60 else 0)
        for i, t in enumerate(times):
            sid = sum(o for o, u in zip(opens, times) if (u is None) if t is None) if t is None else \
                sum(o for o, u in zip(opens, times) if u is None or u <= t)
            start, end, n = out.get((ip, sid), (t, t, 0))
            if t is not None:
                start = t if start is None else min(start, t)
                end = t if end is None else max(end, t)
            out[(ip, sid)] = (start, end, n + 1)
    return out


def spark_sessions(df, timeout, bucket_seconds=None):
    got = {}
    for r in sessionize(df, timeout, bucket_seconds=bucket_seconds).collect():
        s = None if r.session_start is None else (r.session_start - EPOCH).total_seconds()
        e = None if r.session_end is None else (r.session_end - EPOCH).total_seconds()
        got[(r.ip, r.session_id)] = (s, e, r.events_count)
    return got


@pytest.mark.parametrize("times,expected", [
    ([0, 1800, 3601], {1: 2, 2: 1}),
    ([0, 0, 4000, 4000], {1: 2, 2: 2}),
    ([None, None, 10, 20], {2: 2, 3: 2}),
    ([0, 1500, 3000, 4500], {1: 4}),
    ([4000, 0, 10], {1: 2, 2: 1}),
    ([86390, 86410], {1: 2}),
    ([], {}),
])
def test_session_cases(spark, times, expected):
    df = requests_df(spark, [("c", t, "/") for t in times])
    got = {r.session_id: r.events_count for r in sessionize(df, 30).collect()}
    assert got == expected


def test_null_session_has_null_bounds(spark):
    df = requests_df(spark, [("c", None, "/"), ("c", None, "/x"), ("c", 10, "/")])
    rows = {r.session_id: r for r in sessionize(df, 30).collect()}
    assert rows[2].session_start is None and rows[2].session_end is None
    assert [e.endpoint for e in rows[2].events] == ["/", "/x"]


def test_empty_input_keeps_schema(spark):
    df = requests_df(spark, [])
    out = sessionize(df, 30)
    assert out.columns == ["ip", "session_id", "session_start", "session_end", "events_count", "events"]
    assert out.count() == 0


def test_events_sorted_on_all_fields(spark):
    data = [("c", EPOCH, "POST", "/b", 200), ("c", EPOCH, "GET", "/z", 500), ("c", EPOCH, "GET", "/z", 200),
            ("c", None, "GET", "/n", 200)]
    df = spark.createDataFrame(data, SCHEMA)
    rows = {r.session_id: r for r in sessionize(df, 30).collect()}
    assert [(e.method, e.endpoint, e.status) for e in rows[2].events] == [
        ("GET", "/z", 200), ("GET", "/z", 500), ("POST", "/b", 200)]


def test_negative_timeout_rejected(spark):
    with pytest.raises(ValueError):
        sessionize(requests_df(spark, [("c", 0, "/")]), -1)


def test_copies_dropped_by_line_identity(spark):
    data = [("f", 1, "c", EPOCH, "GET", "/", 200), ("f", 1, "c", EPOCH, "GET", "/", 200),
            ("f", 2, "c", None, "GET", "/", 200), ("f", 2, "c", None, "GET", "/", 200)]
    df = spark.createDataFrame(data, "file_path string, line_no bigint, " + SCHEMA)
    got = sorted((r.session_id, r.events_count) for r in sessionize(df, 30, dedupe_keys=["file_path", "line_no"]).collect())
    assert got == [(1, 1), (2, 1)]
    got = sorted((r.session_id, r.events_count) for r in session_summaries(df, 30, dedupe_keys=["file_path", "line_no"]).collect())
    assert got == [(1, 1), (2, 1)]


# Made-up traffic: a few clients, times on a coarse grid so that ties and exact-boundary gaps occur.
traffic = st.lists(
    st.tuples(st.sampled_from(["a", "b", "10.0.0.1"]),
              st.one_of(st.none(), st.integers(0, 40).map(lambda k: k * 450)),
              st.sampled_from(["/", "/x"])),
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(traffic, st.sampled_from([0, 1, 15, 30, 60]), st.sampled_from([None, 1, 7, 450, 901]))
def test_matches_brute_force(spark, rows, timeout, bucket_seconds):
    df = requests_df(spark, rows)
    expected = brute_force(rows, timeout)
    if bucket_seconds is not None and bucket_seconds > max(1, timeout * 60):
        with pytest.raises(ValueError):
            sessionize(df, timeout, bucket_seconds=bucket_seconds)
        bucket_seconds = None
    assert spark_sessions(df, timeout, bucket_seconds) == expected
    summaries = {(r.ip, r.session_id): r.events_count
                 for r in session_summaries(df, timeout, bucket_seconds=bucket_seconds).collect()}
    assert summaries == {k: v[2] for k, v in expected.items()}
    assert session_count(df, timeout).collect()[0].sessions == len(expected)


@settings(max_examples=10, deadline=None)
@given(traffic)
def test_longer_timeout_never_adds_sessions(spark, rows):
    df = requests_df(spark, rows)
    counts = [session_count(df, t).collect()[0].sessions for t in (0, 5, 30, 240)]
    assert counts == sorted(counts, reverse=True)


def test_tags_agree_with_sessions(spark):
    rows = [("c", t, "/") for t in (None, 0, 0, 1800, 3601, 9000)]
    df = requests_df(spark, rows)
    tags = sorted(((r.timestamp is not None, r.timestamp), r.new_session, r.session_id) for r in tag_requests(df, 30).collect())
    assert [t[1] for t in tags] == [1, 0, 1, 0, 1, 1]
    assert [t[2] for t in tags] == [1, 2, 2, 2, 3, 4]


def test_plan_stays_in_the_jvm(spark):
    df = requests_df(spark, [("c", 0, "/")])
    for out in (sessionize(df, 30), session_summaries(df, 30), tag_requests(df, 30)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_summary_path_never_shuffles_request_payload(spark):
    df = requests_df(spark, [("c", 0, "/")])
    inputs = exchange_inputs(session_summaries(df, 30))
    assert inputs and not any("endpoint" in i for i in inputs)


def test_sessionize_shuffles_request_rows_once(spark):
    df = requests_df(spark, [("c", 0, "/")])
    inputs = exchange_inputs(sessionize(df, 30))
    # raw request rows cross the network once; event lists cross once more as partial buffers
    assert sum("endpoint" in i for i in inputs) == 1
    assert sum("buf" in i for i in inputs) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timed_sessions_equal_spark_session_windows(spark, data_root, folder):
    # Spark's session window merges an event that falls at or before the end of the open
    # window, so a gap equal to its duration continues the session, as the timeout does
    # here. NULL-time sessions have no counterpart and are left out.
    d = os.path.join(data_root, folder)
    ours = sessionize(tables.keyed_requests(spark, d), 30, dedupe_keys=tables.LINE_KEY, with_events=False)
    ours = ours.where(F.col("session_start").isNotNull()).select("ip", "session_start", "session_end", "events_count")
    timed = tables.requests(spark, d).where(F.col("timestamp").isNotNull())
    spark_windows = timed.groupBy("ip", F.session_window("timestamp", "30 minutes").alias("w")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
    ).select("ip", "session_start", "session_end", "events_count")
    assert row_counter(ours) == row_counter(spark_windows)


# Made-up traffic with three pages, so that paths differ.
page_traffic = st.lists(
    st.tuples(st.sampled_from(["a", "b"]),
              st.one_of(st.none(), st.integers(0, 30).map(lambda k: k * 450)),
              st.sampled_from(["/", "/x", "/y"])),
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(page_traffic, st.sampled_from([None, 1, 450]))
def test_paths_follow_the_event_lists(spark, rows, bucket_seconds):
    df = requests_df(spark, rows)
    occurrences, sessions = collections.Counter(), collections.defaultdict(set)
    for r in sessionize(df, 30).collect():
        pages = [e.endpoint for e in r.events]
        for i in range(len(pages) - 2):
            occurrences[tuple(pages[i:i + 3])] += 1
            sessions[tuple(pages[i:i + 3])].add((r.ip, r.session_id))
    positions = event_positions(df, 30, bucket_seconds=bucket_seconds)
    per_client = collections.defaultdict(list)
    for r in positions.collect():
        per_client[r.ip].append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in per_client.values())
    got = {(r.step1, r.step2, r.step3): (r.occurrences, r.sessions) for r in endpoint_paths(positions).collect()}
    assert got == {k: (n, len(sessions[k])) for k, n in occurrences.items()}


def test_path_length_must_be_at_least_two(spark):
    with pytest.raises(ValueError):
        endpoint_paths(event_positions(requests_df(spark, [("a", 0, "/")]), 30), 1)


def test_paths_cross_the_stretches_of_a_long_session(spark):
    pages = [f"/{i % 7}" for i in range(2100)]
    positions = event_positions(requests_df(spark, [("a", i, page) for i, page in enumerate(pages)]), 30)
    got = {(r.step1, r.step2, r.step3): (r.occurrences, r.sessions, r.clients) for r in endpoint_paths(positions).collect()}
    assert got == {k: (n, 1, 1) for k, n in collections.Counter(zip(pages, pages[1:], pages[2:])).items()}


def test_an_event_moves_once_to_its_path(spark):
    paths = endpoint_paths(event_positions(requests_df(spark, [("a", 0, "/")]), 30))
    plan = paths._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan and "[0,1,2]" not in plan and "lead(" in plan


def test_lines_are_split_once_for_each_reading(spark):
    """Joins on the client must not add filters that parse every line again."""
    lines = spark.createDataFrame([("a.log", 1, "x")], "file_path string, line_no long, value string")
    plan = sessionize(parse_lines(lines), 30, dedupe_keys=["file_path", "line_no"])._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("split(" in line for line in filters)
