"""The request archive, landing completeness and pseudonymized logs on small hand-made lines."""

import datetime
import glob
import os

import pytest

from helpers import lines_df, rows
from weblogkit import catalog, tables
from weblogkit.operators.parse import parse_lines
from weblogkit.operators.sessionize import sessionize
from weblogkit.plans.completeness import day_completeness
from weblogkit.plans.pseudonyms import pseudonymized_lines, write_shared_log

LINES = [
    '1.2.3.4 - mary [05/Mar/2024:23:59:59 +0000] "GET /a HTTP/1.1" 200 12 "-" "made \\"up\\" agent \\\\"\r',
    '1.2.3.4 id - [06/Mar/2024:00:00:00 +0000] "GET /b HTTP/1.1" 304 - "http://x/" ""',
    '5.6.7.8 - - [31/Feb/2024:00:00:00 +0000] "GET /c HTTP/1.1" 200 12abc "r" "a"',
    '5.6.7.8 - - [06/Mar/2024:00:00:00 +0000] "GET /d HTTP/1.1" 200 1  "r" "a"',
    '5.6.7.8 - - [06/Mar/2024:00:00:00 +0000] "GET /e HTTP/1.1" 200 1 "' + "long" * 5000 + '" "a\\',
    "junk from 5.6.7.8",
]
KEY = b"a made-up key for this test only"


def test_days_are_ready_when_nearly_all_has_landed(spark):
    day = datetime.datetime(2024, 3, 5, tzinfo=datetime.timezone.utc)
    after = lambda hours: day + datetime.timedelta(hours=24 + hours)
    counts = {"a.log": 98, "b.log": 1, "c.log": 1, "d.log": 0}
    requests = [(f, day) for f, n in counts.items() for _ in range(n)] + [("a.log", None), ("gone.log", after(1)), ("d.log", after(0))]
    files = [("a.log", after(-3)), ("b.log", after(6)), ("c.log", after(30)), ("d.log", after(90))]
    got = day_completeness(
        spark.createDataFrame(requests, "file_path string, timestamp timestamp"), spark.createDataFrame(files, "file_path string, landed_at timestamp")
    )
    plain = lambda t: t.replace(tzinfo=None)
    assert sorted(rows(got)) == [
        (day.date(), 100, 98, 99, 99, 0, plain(after(6)), plain(after(30))),
        (datetime.date(2024, 3, 6), 2, 0, 0, 0, 1, None, plain(after(90))),
    ]


def test_shared_log_keeps_sessions_and_hides_clients(spark, data_root, scratch_dir):
    lines = tables.access_lines(spark, os.path.join(data_root, "sf0.001"))
    shared = pseudonymized_lines(lines, KEY)
    write_shared_log(shared, os.path.join(scratch_dir, "log"))
    text = spark.read.option("lineSep", "\n").text(os.path.join(scratch_dir, "log"))
    mine = sessionize(parse_lines(text)).drop("ip")
    assert rows(mine) == rows(catalog.sessionize_logs(spark, os.path.join(data_root, "sf0.001")).drop("ip"))
    assert text.where("value LIKE '%203.0.113.7%' OR value LIKE '%10.%.%.% - %'").count() == 0
    again = {r.client for r in pseudonymized_lines(lines, KEY).select("client").distinct().collect()}
    assert again == {r.client for r in shared.select("client").distinct().collect()}
    assert again.isdisjoint(r.client for r in pseudonymized_lines(lines, KEY + b"!").select("client").distinct().collect())


def test_the_key_is_in_no_plan_and_no_file(spark, scratch_dir):
    shared = pseudonymized_lines(lines_df(spark, LINES), KEY)
    assert [r.entry for r in shared.where("line_no = 1").collect()] == [LINES[0][LINES[0].index("["):-1]]
    plan = shared._jdf.queryExecution().toString()
    write_shared_log(shared, os.path.join(scratch_dir, "log"))
    written = b"".join(open(p, "rb").read() for p in glob.glob(f"{scratch_dir}/**/*", recursive=True) if os.path.isfile(p))
    assert KEY.decode() not in plan and KEY.hex() not in plan and KEY not in written and b"1.2.3.4" not in written
    with pytest.raises(ValueError):
        pseudonymized_lines(lines_df(spark, LINES), b"short")
