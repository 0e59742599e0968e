"""Client addresses grouped into networks, and the per-network traffic report, on hand-built input.

Addresses, host names and paths below are made up for the test.
"""

import datetime

import pytest

from helpers import lines_df
from weblogkit.functions.address import address_network
from weblogkit.operators.parse import parse_lines
from weblogkit.plans.traffic import client_network_traffic

CASES = [
    ("10.1.2.3", "ipv4", "10.1.2.0/24"),
    ("10.1.2.255", "ipv4", "10.1.2.0/24"),
    (" 10.1.2.3 ", "ipv4", "10.1.2.0/24"),
    ("10.1.2.256", "other", "10.1.2.256"),
    ("10.1.2", "other", "10.1.2"),
    ("10.1.2.3\n", "other", "10.1.2.3\n"),
    ("2001:db8:0:2c::1", "ipv6", "2001:0db8:0000:002c::/64"),
    ("2001:DB8:0:2C::5", "ipv6", "2001:0db8:0000:002c::/64"),
    ("2001:db8:ffff:ff00::5", "ipv6", "2001:0db8:ffff:ff00::/64"),
    ("::1", "ipv6", "0000:0000:0000:0000::/64"),
    ("fe80::", "ipv6", "fe80:0000:0000:0000::/64"),
    ("1:2:3:4:5:6:7:8", "ipv6", "0001:0002:0003:0004::/64"),
    ("1:2:3:4:5:6:7:8:9", "other", "1:2:3:4:5:6:7:8:9"),
    ("1:2:3:4:5:6:7::8", "other", "1:2:3:4:5:6:7::8"),
    ("1::2::3", "other", "1::2::3"),
    ("2001:db8::g", "other", "2001:db8::g"),
    ("cc2ff89.dsl.example.net", "host", "dsl.example.net"),
    ("Crawl-7.Example.NET", "host", "example.net"),
    ("localhost", "other", "localhost"),
    ("-", "other", "-"),
    ("host.123", "other", "host.123"),
]


@pytest.mark.parametrize("ip,kind,network", CASES)
def test_address_network(spark, ip, kind, network):
    (row,) = spark.createDataFrame([(ip,)], "ip string").select(address_network("ip").alias("n")).collect()
    assert (row.n.kind, row.n.network) == (kind, network)


def test_null_address_has_no_network(spark):
    (row,) = spark.createDataFrame([(None,)], "ip string").select(address_network("ip").alias("n")).collect()
    assert (row.n.kind, row.n.network) == (None, None)


def _line(ip, hms, status=200, size=100):
    return f'{ip} - - [05/Mar/2024:{hms} +0000] "GET /a HTTP/1.1" {status} {size}'


def test_network_traffic_combines_neighbouring_clients(spark):
    texts = [
        _line("10.0.0.1", "10:00:00"),
        _line("10.0.0.1", "10:05:00", status=404, size=10),
        _line("10.0.0.2", "09:00:00", status=503, size=99999999999999999999),  # size too large: unknown
        _line("10.0.1.9", "11:00:00"),
        _line("2001:db8:0:2c::1", "12:00:00"),
        _line("2001:db8:0:2c::2", "12:30:00", status=500),
        _line("a1.dsl.example.net", "08:00:00"),
        _line("b2.dsl.example.net", "08:10:00"),
        "not a log line",
    ]
    got = {(r.kind, r.network): r for r in client_network_traffic(parse_lines(lines_df(spark, texts))).collect()}
    assert set(got) == {
        ("ipv4", "10.0.0.0/24"), ("ipv4", "10.0.1.0/24"), ("ipv6", "2001:0db8:0000:002c::/64"), ("host", "dsl.example.net"),
    }
    n = got[("ipv4", "10.0.0.0/24")]
    assert (n.requests, n.clients, n.errors_4xx, n.errors_5xx, n.total_bytes) == (3, 2, 1, 1, 110)
    assert (n.first_seen, n.last_seen) == (datetime.datetime(2024, 3, 5, 9, 0), datetime.datetime(2024, 3, 5, 10, 5))
    v6 = got[("ipv6", "2001:0db8:0000:002c::/64")]
    assert (v6.requests, v6.clients, v6.errors_5xx, v6.total_bytes) == (2, 2, 1, 200)
    host = got[("host", "dsl.example.net")]
    assert (host.requests, host.clients, host.errors_4xx) == (2, 2, 0)


def test_network_traffic_of_a_hot_client_matches_a_plain_count(spark):
    texts = [_line("10.9.9.9", f"10:{m:02d}:{s:02d}") for m in range(60) for s in range(0, 60, 5)]
    texts += [_line("10.9.9.1", "10:00:00")]
    (row,) = client_network_traffic(parse_lines(lines_df(spark, texts))).collect()
    assert (row.network, row.requests, row.clients, row.total_bytes) == ("10.9.9.0/24", 721, 2, 72100)
