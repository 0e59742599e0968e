import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import exchange_inputs, lines_df
from weblogkit import catalog
from weblogkit.functions.clf import CLF_PATTERN, GROUPS, clf_tokens, token_fields
from weblogkit.operators.parse import parse_access_log, parse_lines, parse_rejects
from weblogkit.plans.lines import input_status, log_file_select, parse_quality_by_file
from weblogkit.sources.landing import landed_lines

BASE = 'h - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5'


def parse_one(spark, line):
    out = parse_access_log(lines_df(spark, [line])).collect()
    return out[0] if out else None


def utc(*a):
    return dt.datetime(*a)


def test_base_line(spark):
    r = parse_one(spark, BASE)
    assert (r.ip, r.timestamp, r.method, r.endpoint, r.protocol, r.status, r.bytes) == (
        "h", utc(2024, 3, 5, 10), "GET", "/a", "HTTP/1.1", 200, 5)


@pytest.mark.parametrize("line,field,expected", [
    (BASE + ' "-" "ua"', "bytes", 5),
    (BASE.replace(" 5", " 12abc"), "bytes", 12),
    (BASE.replace("h ", "::1 ", 1), "ip", "::1"),
    ('h - - [05/Mar/2024:10:00:00 +0000] "x /a?q=%20 y" 007 5', "status", 7),
    ('h - - [05/Mar/2024:10:00:00 +0000] "x /a?q=%20 y" 007 5', "method", "x"),
    (BASE.replace("+0000", "+0530"), "timestamp", utc(2024, 3, 5, 4, 30)),
    (BASE.replace("Mar", "mar").replace("+0000", "-0800"), "timestamp", utc(2024, 3, 5, 18)),
    (BASE.replace("Mar", "MAR"), "timestamp", utc(2024, 3, 5, 10)),
    (BASE.replace("05/Mar", "31/Feb"), "timestamp", None),
    (BASE.replace("Mar", "Foo"), "timestamp", None),
    (BASE.replace("10:00:00", "24:00:00"), "timestamp", None),
    (BASE.replace("10:00:00", "10:00:60"), "timestamp", None),
    (BASE.replace("+0000", "+1900"), "timestamp", None),
    (BASE.replace("05/Mar", "5/Mar"), "timestamp", None),
    (BASE.replace("Mar", "March"), "timestamp", None),
    (BASE.replace("2024", "24"), "timestamp", None),
    (BASE.replace(" 5", " 9223372036854775808"), "bytes", None),
    (BASE.replace(" 5", " 9223372036854775807"), "bytes", 9223372036854775807),
    (BASE.replace(" +0000", "\t+0000"), "timestamp", utc(2024, 3, 5, 10)),
    ("﻿" + BASE, "ip", "h"),
    (BASE + "\r", "bytes", 5),
])
def test_parser_cases(spark, line, field, expected):
    cleaned = landed_lines(lines_df(spark, [line]))
    r = parse_access_log(cleaned).collect()
    assert len(r) == 1
    assert r[0][field] == expected


@pytest.mark.parametrize("line", [
    BASE.replace(" 5", " -"),
    BASE.replace(" 200 ", " 2000 "),
    BASE.replace('"GET /a HTTP/1.1"', '"-"'),
    BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'),
    BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'),
    " " + BASE,
    BASE.replace("h - -", "h  - -"),
    BASE.replace("+0000", "+00:00"),
    "",
    "\tat org.example.Handler.process(Handler.java:1)",
])
def test_rejected_lines(spark, line):
    assert parse_one(spark, line) is None
    assert parse_rejects(lines_df(spark, [line])).count() == 1


# Made-up fragments for generated log lines: tokens with odd characters, quotes and Unicode.
token = st.text(alphabet=st.sampled_from(list('ab/?=%"[]:-.1é中�')), min_size=1, max_size=6)
space = st.sampled_from([" ", " ", " ", "\t", "  "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(token, token, token, space, token, token, token, st.sampled_from(["200", "007", "99"]),
                          st.sampled_from(["5", "12abc", "-", "", "99999999999999999999"]),
                          st.sampled_from(["", ' "-" "ua x"', " tail"])), min_size=1, max_size=8))
def test_split_fields_equal_regex_groups(spark, parts):
    """The one-split field extraction agrees with the grammar's capture groups on every match."""
    texts = [f'{ip} - {user} [{t}/Mar/2024:10:00:00{sp}+0000] "{m} {e} {p}" {s} {b}{tail}'
             for ip, user, t, sp, m, e, p, s, b, tail in parts]
    df = lines_df(spark, texts).where(F.col("value").rlike(CLF_PATTERN))
    f = token_fields(clf_tokens("value"))
    names = ["ip", "method", "endpoint", "protocol", "status_text", "bytes_text"]
    got = df.select(*[f[n].alias(n) for n in names],
                    *[F.regexp_extract("value", CLF_PATTERN, GROUPS[n]).alias("re_" + n) for n in names]).collect()
    for r in got:
        for n in names:
            assert r[n] == r["re_" + n]


def test_eligible_files(spark):
    names = ["a.LOG", "b.Data", "c.txt", "d.csv", "a.log.1", "notes.md", "archive/a.log", "_tmp_a.log", ".a.log"]
    df = spark.createDataFrame([(n, 1, BASE) for n in names], "file_path string, line_no bigint, value string")
    got = {r.file_path for r in log_file_select(df).collect()}
    assert got == {"a.LOG", "b.Data", "c.txt", "d.csv"}


def test_repeated_lines_count_once(spark):
    df = spark.createDataFrame([("a.log", 1, BASE), ("a.log", 1, BASE), ("a.log", 2, "junk")],
                               "file_path string, line_no bigint, value string")
    assert [tuple(r) for r in input_status(df).collect()] == [("ok", 2, 1)]
    q = parse_quality_by_file(df).collect()[0]
    assert (q.lines, q.parsed, q.rejected) == (2, 1, 1)


def test_input_status_values(spark):
    empty = spark.createDataFrame([], "file_path string, line_no bigint, value string")
    assert input_status(empty).collect()[0].status == "no_lines"
    junk = lines_df(spark, ["junk", ""])
    assert input_status(junk).collect()[0].status == "bad_format"


def test_parse_keeps_line_identity(spark):
    out = parse_lines(lines_df(spark, [BASE, "x"])).collect()
    assert [(r.file_path, r.line_no) for r in out] == [("a.log", 1)]


@pytest.mark.parametrize("job", ["clf_extract", "clf_numeric_cast", "strip_brackets", "clf_timestamp"])
def test_field_jobs_shuffle_no_line_text(spark, data_root, job):
    inputs = exchange_inputs(getattr(catalog, job)(spark, os.path.join(data_root, "sf0.001")))
    assert inputs and not any("value#" in line for line in inputs)
