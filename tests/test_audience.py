"""Referrer and user-agent fields of combined-format lines, and the reports built on them.

Every address, URL and agent text below is made up for the test.
"""

from pyspark.sql import functions as F

from helpers import lines_df
from weblogkit.plans.audience import agent_families, combined_requests, not_found_links, referrer_traffic

HEAD = '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 512'


def _fields(spark, texts):
    got = combined_requests(lines_df(spark, texts)).orderBy("line_no").collect()
    return [(r.referrer, r.agent) for r in got]


def test_tail_fields_as_logged(spark):
    texts = [
        HEAD + ' "https://shop.example.com/p?x=1" "Mozilla/5.0 (X11)"',
        HEAD,  # common format: no tail
        HEAD + ' "-" "-"',
        HEAD + ' "" ""',
        HEAD + r' "-" "agent with \"quotes\" inside"',
        HEAD + ' "-"',  # only one quoted field: not a combined tail
        '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 12abc "-" "curl/8.0"',
        HEAD + ' "https://a.example.com/" "curl/8.0" extra text',
    ]
    assert _fields(spark, texts) == [
        ("https://shop.example.com/p?x=1", "Mozilla/5.0 (X11)"),
        (None, None),
        ("-", "-"),
        ("", ""),
        ("-", r"agent with \"quotes\" inside"),
        (None, None),
        (None, None),
        ("https://a.example.com/", "curl/8.0"),
    ]


def test_lines_outside_the_grammar_are_not_counted(spark):
    texts = ["", "junk", '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 304 - "-" "curl/8.0"']
    assert combined_requests(lines_df(spark, texts)).count() == 0


def test_reports_count_repeated_lines_once(spark):
    texts = [
        '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "https://r.example.com/x" "curl/8"',
        '10.0.0.2 - - [05/Mar/2024:10:00:01 +0000] "GET /a HTTP/1.1" 200 5 "https://r.example.com/x?y" "curl/8"',
        '10.0.0.2 - - [05/Mar/2024:10:00:02 +0000] "GET /b HTTP/1.1" 200 5 "-" "Mozilla/5.0"',
        '10.0.0.3 - - [05/Mar/2024:10:00:03 +0000] "GET /b HTTP/1.1" 200 5',
    ]
    lines = lines_df(spark, texts)
    twice = lines.unionByName(lines)  # the same file loaded twice
    refs = {tuple(r) for r in referrer_traffic(twice).collect()}
    assert refs == {("url", "r.example.com", "/x", 2, 2), ("none", None, None, 1, 1)}
    records = spark.createDataFrame(
        [
            (1, "2024-03-05 10:00:00", " 10.0.0.9 ", "2024-03-05 10:00:00", "GET", "/", "HTTP/1.1", 200, 1, "curl/8"),
            (2, "2024-03-05 10:05:00", " 10.0.0.9 ", "2024-03-05 10:00:00", "GET", "/", "HTTP/1.1", 200, 1, "curl/8"),
            (3, "2024-03-05 10:05:00", "10.0.0.9", "2024-03-05 10:01:00", "GET", "/", "HTTP/1.1", 200, 1, None),
        ],
        "seq bigint, received_at string, ip string, timestamp string, method string, endpoint string, "
        "protocol string, status int, bytes bigint, user_agent string",
    ).withColumn("received_at", F.to_timestamp("received_at")).withColumn("timestamp", F.to_timestamp("timestamp"))
    fams = {tuple(r) for r in agent_families(twice, records).collect()}
    assert fams == {
        ("logs", "script", 2, 2),
        ("logs", "browser", 1, 1),
        ("logs", "unknown", 1, 1),
        ("feed", "script", 1, 1),
        ("feed", "unknown", 1, 1),
    }


def test_not_found_links_by_referrer(spark):
    texts = [
        '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /gone HTTP/1.1" 404 5 "https://Blog.example.com/post?id=1" "Mozilla/5.0"',
        '10.0.0.2 - - [05/Mar/2024:10:00:01 +0000] "GET /gone HTTP/1.1" 404 5 "https://blog.example.com/post" "curl/8"',
        '10.0.0.2 - - [05/Mar/2024:10:00:02 +0000] "GET /gone HTTP/1.1" 404 5 "-" "curl/8"',
        '10.0.0.3 - - [05/Mar/2024:10:00:03 +0000] "GET /.env HTTP/1.1" 404 9',  # no referrer field
        '10.0.0.3 - - [31/Feb/2024:10:00:03 +0000] "GET /.env HTTP/1.1" 404 9',  # impossible date, still a 404
        '10.0.0.4 - - [05/Mar/2024:10:00:04 +0000] "GET /gone HTTP/1.1" 200 5 "-" "curl/8"',
        '10.0.0.4 - - [05/Mar/2024:10:00:05 +0000] "GET /gone HTTP/1.1" 4040 5 "-" "curl/8"',
        "not a log line 404",
    ]
    lines = lines_df(spark, texts)
    twice = lines.unionByName(lines)  # the same file loaded twice
    got = {tuple(r) for r in not_found_links(twice).collect()}
    assert got == {
        ("/gone", "url", "blog.example.com", "/post", 2, 2),
        ("/gone", "none", None, None, 1, 1),
        ("/.env", "unknown", None, None, 2, 1),
    }
