"""Bandwidth, peak request rate, rolling active clients, error spikes, the client-day rollup and site search, on hand-built log lines.

Addresses, paths and sizes below are made up for the test.
"""

import datetime
import random

import pytest

from helpers import lines_df
from weblogkit.operators.parse import parse_lines
from weblogkit.operators.sessionize import event_positions, session_summaries
from weblogkit.plans.sessions import site_search_terms
from weblogkit.plans.traffic import (
    client_daily_rollup, client_network_traffic, client_peak_rate, endpoint_bandwidth, error_spikes_hourly, hourly_traffic,
    rolling_active_clients, status_daily, top_clients,
)


def _line(ip, hms, path, size, day="05/Mar/2024", zone="+0000", status=200):
    return f'{ip} - - [{day}:{hms} {zone}] "GET {path} HTTP/1.1" {status} {size}'


def _at(h, m):
    return datetime.datetime(2024, 3, 5, h, m)


def test_bandwidth_counts_unknown_sizes_apart(spark):
    texts = [
        _line("10.0.0.1", "10:00:00", "/a", 100),
        _line("10.0.0.2", "10:00:05", "/a", 300),
        _line("10.0.0.1", "10:00:09", "/a", 99999999999999999999),  # too large for a long
        _line("10.0.0.3", "10:01:00", "/b", 600),
        _line("10.0.0.3", "10:01:00", "/c", 99999999999999999999),
        "not a log line",
    ]
    got = {r.endpoint: r for r in endpoint_bandwidth(parse_lines(lines_df(spark, texts))).collect()}
    assert set(got) == {"/a", "/b", "/c"}
    a, b, c = got["/a"], got["/b"], got["/c"]
    assert (a.requests, a.sized_requests, a.total_bytes, a.max_bytes) == (3, 2, 400, 300)
    assert a.mean_bytes == 200.0 and abs(a.bytes_share - 0.4) < 1e-12
    assert (b.requests, b.total_bytes, b.bytes_share) == (1, 600, 0.6)
    assert (c.requests, c.sized_requests, c.total_bytes, c.mean_bytes, c.bytes_share) == (1, 0, None, None, None)


def test_bandwidth_share_is_null_without_any_known_size(spark):
    texts = [_line("10.0.0.1", "10:00:00", "/a", 99999999999999999999)]
    (row,) = endpoint_bandwidth(parse_lines(lines_df(spark, texts))).collect()
    assert row.requests == 1 and row.total_bytes is None and row.bytes_share is None


def test_peak_minute_is_the_earliest_of_the_busiest(spark):
    texts = [
        # two minutes with two requests each, one with one: the earlier busy minute wins
        _line("10.0.0.1", "10:05:01", "/a", 1),
        _line("10.0.0.1", "10:05:59", "/a", 1),
        _line("10.0.0.1", "10:02:30", "/a", 1),
        _line("10.0.0.1", "10:02:31", "/b", 1),
        _line("10.0.0.1", "10:09:00", "/a", 1),
        # the same instant written with another offset falls in the same UTC minute
        _line("10.0.0.2", "12:00:10", "/a", 1, zone="+0200"),
        _line("10.0.0.2", "10:00:50", "/a", 1),
        # an impossible date parses with no time and is left out
        _line("10.0.0.2", "10:00:00", "/a", 1, day="31/Feb/2024"),
        _line("10.0.0.3", "10:00:00", "/a", 1, day="31/Feb/2024"),
    ]
    got = {r.ip: r for r in client_peak_rate(parse_lines(lines_df(spark, texts))).collect()}
    assert set(got) == {"10.0.0.1", "10.0.0.2"}
    one, two = got["10.0.0.1"], got["10.0.0.2"]
    assert (one.requests, one.active_minutes, one.peak_minute, one.peak_requests) == (5, 3, _at(10, 2), 2)
    assert abs(one.mean_per_active_minute - 5 / 3) < 1e-12
    assert (two.requests, two.active_minutes, two.peak_minute, two.peak_requests) == (2, 1, _at(10, 0), 2)


def test_peak_rate_of_a_hot_client_spread_over_many_minutes(spark):
    # one client with most of the traffic, spread over an hour, and a quiet one
    texts = [_line("10.9.9.9", f"11:{m:02d}:{s:02d}", "/x", 1) for m in range(60) for s in range(0, 60, 10)]
    texts += [_line("10.9.9.9", "11:30:59", "/x", 1)]
    texts += [_line("10.0.0.1", "11:00:00", "/x", 1)]
    got = {r.ip: r for r in client_peak_rate(parse_lines(lines_df(spark, texts))).collect()}
    hot = got["10.9.9.9"]
    assert (hot.requests, hot.active_minutes, hot.peak_minute, hot.peak_requests) == (361, 60, _at(11, 30), 7)
    assert got["10.0.0.1"].requests == 1


def _brute_rolling(active, widths):
    days = sorted({d for ds in active.values() for d in ds})
    out = {}
    for day in days:
        counts = [sum(1 for ds in active.values() if any(0 <= (day - a).days < w for a in ds)) for w in widths]
        out[day] = (*counts, counts[0] / counts[-1])
    return out


def test_rolling_active_clients_against_brute_force(spark):
    rng = random.Random(11)
    start = datetime.date(2023, 12, 20)
    active = {}
    # gaps of exactly 1, 7 and 28 days join one island; 2, 8 and 29 days split it
    active["10.0.0.1"] = [start + datetime.timedelta(days=k) for k in (0, 1, 3, 10, 17, 25, 54, 82, 111)]
    active["10.0.0.2"] = [start + datetime.timedelta(days=k) for k in (5, 33, 62)]
    for i in range(3, 40):
        active[f"10.0.1.{i}"] = sorted({start + datetime.timedelta(days=rng.randrange(0, 120)) for _ in range(rng.randint(1, 6))})
    texts = []
    for ip, days in active.items():
        for d in days:
            stamp = d.strftime("%d/%b/%Y")
            texts += [_line(ip, "00:00:00", "/a", 1, day=stamp), _line(ip, "23:59:59", "/b", 1, day=stamp)]
    texts.append(_line("10.0.0.9", "10:00:00", "/a", 1, day="31/Feb/2024"))  # no time: not counted
    got = rolling_active_clients(parse_lines(lines_df(spark, texts))).collect()
    assert [c for c in got[0].asDict()] == ["day", "active_1d", "active_7d", "active_28d", "stickiness"]
    want = _brute_rolling(active, (1, 7, 28))
    assert {r.day: (r.active_1d, r.active_7d, r.active_28d, round(r.stickiness, 9)) for r in got} == {
        d: (*v[:3], round(v[3], 9)) for d, v in want.items()
    }


def test_rolling_windows_must_be_positive(spark):
    requests = parse_lines(lines_df(spark, [_line("10.0.0.1", "10:00:00", "/a", 1)]))
    with pytest.raises(ValueError):
        rolling_active_clients(requests, widths=(0, 7))


def test_error_spikes_against_the_trailing_day(spark):
    def hour(day, h, ok, errors):
        stamp = f"{day:02d}/Mar/2024"
        return ([_line("10.0.0.1", f"{h:02d}:10:00", "/a", 1, day=stamp) for _ in range(ok)]
                + [_line("10.0.0.2", f"{h:02d}:20:00", "/a", 1, day=stamp, status=503) for _ in range(errors)])

    texts = hour(4, 10, 99, 1)  # baseline: 1 error in 100 requests
    texts += hour(5, 10, 90, 10)  # exactly 24 hours later: the 4th's hour is still in its baseline
    texts += hour(5, 11, 6, 4)  # high rate but fewer than 5 errors
    texts += hour(5, 12, 0, 5)  # every request an error
    texts += hour(9, 0, 10, 10)  # after a gap of more than a day: no baseline
    texts.append(_line("10.0.0.3", "10:00:00", "/a", 1, day="31/Feb/2024", status=500))  # no time: left out
    got = {(r.hour.day, r.hour.hour): r for r in error_spikes_hourly(parse_lines(lines_df(spark, texts))).collect()}
    assert sorted(got) == [(4, 10), (5, 10), (5, 11), (5, 12), (9, 0)]
    first, day, few, all_errors, gap = (got[k] for k in sorted(got))
    assert (first.requests, first.errors, first.baseline_rate, first.spike) == (100, 1, None, None)
    assert (day.errors, day.error_rate, day.baseline_rate, day.spike) == (10, 0.1, 0.01, True)
    # the 4th's hour is 25 hours back here; the rate is above three times the baseline, the count too low
    assert (few.error_rate, few.baseline_rate, few.spike) == (0.4, 0.1, False)
    assert abs(all_errors.baseline_rate - 14 / 110) < 1e-12 and all_errors.spike is True
    assert (gap.baseline_rate, gap.spike) == (None, None)


def test_error_spike_baseline_must_be_positive(spark):
    with pytest.raises(ValueError):
        error_spikes_hourly(parse_lines(lines_df(spark, [_line("10.0.0.1", "10:00:00", "/a", 1)])), baseline_hours=0)


def test_client_day_rollup_counts_sessions_on_their_first_day(spark):
    texts = [
        # a session from 23:50 on the 5th that runs past midnight, then a new one on the 6th
        _line("10.0.0.1", "23:50:00", "/a", 100, day="05/Mar/2024"),
        _line("10.0.0.1", "00:10:00", "/b", 50, day="06/Mar/2024", status=404),
        _line("10.0.0.1", "09:00:00", "/b", 99999999999999999999, day="06/Mar/2024", status=503),
        _line("10.0.0.1", "10:00:00", "/a", 1, day="31/Feb/2024"),  # no time: not in any day
        _line("10.0.0.2", "12:00:00", "/a", 5, day="06/Mar/2024", status=301),
    ]
    requests = parse_lines(lines_df(spark, texts))
    got = {(r.ip, r.day.day): r for r in client_daily_rollup(requests, session_summaries(requests, 30)).collect()}
    assert sorted(got) == [("10.0.0.1", 5), ("10.0.0.1", 6), ("10.0.0.2", 6)]
    first, second, other = got[("10.0.0.1", 5)], got[("10.0.0.1", 6)], got[("10.0.0.2", 6)]
    assert (first.requests, first.sessions_started, first.total_bytes, first.s2xx) == (1, 1, 100, 1)
    assert (second.requests, second.sessions_started, second.total_bytes, second.distinct_endpoints) == (2, 1, 50, 1)
    assert (second.s4xx, second.s5xx, second.first_seen, second.last_seen) == (
        1, 1, datetime.datetime(2024, 3, 6, 0, 10), datetime.datetime(2024, 3, 6, 9, 0))
    assert (other.requests, other.sessions_started, other.s3xx, other.other) == (1, 1, 1, 0)


def test_search_terms_decoding_depth_and_follow_through(spark):
    texts = [
        _line("10.0.0.1", "10:00:00", "/search?q=Red+Shoes&page=1", 1),
        _line("10.0.0.1", "10:00:30", "/products/7", 1),  # follows the search in the same session
        _line("10.0.0.1", "10:01:00", "/search?page=3&q=red%20shoes", 1),
        _line("10.0.0.1", "11:30:00", "/products/8", 1),  # next session: not a follow-through
        _line("10.0.0.2", "10:00:00", "/search?q=bad%zz", 1),  # malformed escape: no usable term
        _line("10.0.0.2", "10:00:10", "/search", 1),  # no term at all
        _line("10.0.0.2", "10:00:20", "/search?q=caf%C3%A9&page=99999999999", 1),  # page too large for an int
        _line("10.0.0.2", "10:00:30", "/products", 1),
        _line("10.0.0.3", "10:00:00", "/searching?q=x", 1),  # another path
    ]
    positions = event_positions(parse_lines(lines_df(spark, texts)), 30)
    got = {r.term: (r.searches, r.clients, r.sessions, r.deepest_page, r.later_page_searches, r.followed_by_product)
           for r in site_search_terms(positions).collect()}
    assert got == {
        "red shoes": (2, 1, 1, 3, 1, 1),
        None: (2, 1, 1, 1, 0, 0),
        "caf\u00e9": (1, 1, 1, None, 0, 1),
    }


def test_byte_totals_beyond_a_long_are_unknown(spark):
    largest = 2**63 - 1
    texts = [_line("10.0.0.1", "10:00:00", "/a", largest), _line("10.0.0.2", "10:00:05", "/a", largest), _line("10.0.0.1", "11:00:00", "/b", 5)]
    requests = parse_lines(lines_df(spark, texts))
    assert {r.endpoint: r.total_bytes for r in endpoint_bandwidth(requests).collect()} == {"/a": None, "/b": 5}
    assert {r.hour.hour: r.bytes for r in hourly_traffic(requests).collect()} == {10: None, 11: 5}
    assert [r.bytes for r in status_daily(requests).collect()] == [None]
    assert [r.total_bytes for r in client_network_traffic(requests).collect()] == [None]


def test_top_clients_keep_ties_at_the_cut(spark):
    # Made up: one client with three requests, then 20 with two, which all share second place; those with one miss the cut.
    counts = {"10.0.0.1": 3, **{f"10.0.1.{i}": 2 for i in range(18)}, "10.0.2.1": 2, "10.0.2.2": 2, "10.0.3.1": 1, "10.0.3.2": 1}
    texts = [_line(ip, f"10:00:0{k}", "/a", 1) for ip, n in counts.items() for k in range(n)]
    got = {r.ip for r in top_clients(parse_lines(lines_df(spark, texts))).collect()}
    assert got == {ip for ip, n in counts.items() if n > 1}
