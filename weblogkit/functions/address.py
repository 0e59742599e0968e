"""Column expressions that group client addresses into the networks they come from.

A client address in a log line is an IPv4 address, an IPv6 address (possibly compressed
with ``::``) or, where the server resolved it, a host name. Abuse and capacity reports
look at networks rather than single addresses, because one source often spreads its
requests over many neighbouring addresses:

* IPv4 addresses group by their ``/24`` network, written ``a.b.c.0/24``;
* IPv6 addresses group by their ``/64`` network, the first four groups written in full
  (four lower-case hex digits each) followed by ``::/64``;
* host names group by their parent domain (the name without its first label);
* anything else is its own group, kind ``other``, keyed by the lower-cased text.

Patterns are anchored at the very end of the text, not before a final line break.
All of it is built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"
# A host name: dot-separated labels whose last label (the top-level domain) holds a letter.
HOST_PATTERN = r"^([a-z0-9_-]+\.)+[0-9_-]*[a-z][a-z0-9_-]*\z"
IPV6_GROUP_PATTERN = r"^[0-9a-f]{1,4}\z"


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def ipv6_groups(ip: Column) -> tuple[Column, Column]:
    """The eight groups of an IPv6 address with ``::`` expanded, and whether the text is one."""
    halves = F.split(ip, "::")
    head = _groups(halves[0])
    tail = F.when(F.size(halves) == 2, _groups(halves[1])).otherwise(F.array().cast("array<string>"))
    missing = F.lit(8) - F.size(head) - F.size(tail)
    compressed = F.size(halves) == 2
    groups = F.when(compressed, F.concat(head, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), tail)).otherwise(head)
    valid = (
        (F.size(halves) <= 2)
        & (~compressed | (missing >= 1))
        & (F.size(groups) == 8)
        & F.forall(groups, lambda g: g.rlike(IPV6_GROUP_PATTERN))
    )
    return groups, valid


def address_network(ip_col: str | Column = "ip") -> Column:
    """``struct<kind, network>`` for a client address; NULL address gives NULL fields."""
    ip = F.lower(F.trim(F.col(ip_col) if isinstance(ip_col, str) else ip_col))
    groups, v6 = ipv6_groups(ip)
    v4 = ip.rlike(IPV4_PATTERN) & F.forall(F.split(ip, r"\."), lambda o: o.cast("int") <= 255)
    host = ip.rlike(HOST_PATTERN)
    kind = (
        F.when(ip.isNull(), F.lit(None))
        .when(ip.contains(":"), F.when(v6, F.lit("ipv6")).otherwise(F.lit("other")))
        .when(v4, F.lit("ipv4"))
        .when(host, F.lit("host"))
        .otherwise(F.lit("other"))
    )
    network = (
        F.when(kind == "ipv4", F.concat(F.regexp_replace(ip, r"\.[0-9]+\z", ""), F.lit(".0/24")))
        .when(kind == "ipv6", F.concat(F.array_join(F.transform(F.slice(groups, 1, 4), lambda g: F.lpad(g, 4, "0")), ":"), F.lit("::/64")))
        .when(kind == "host", F.regexp_replace(ip, r"^[^.]+\.", ""))
        .otherwise(ip)
    )
    return F.struct(kind.alias("kind"), network.alias("network"))
